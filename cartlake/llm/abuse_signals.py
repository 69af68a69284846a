"""Abuse detection features based on context-weighted lexicon matches."""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.batches import strings_to_buffers, split_words, strings_from_buffers
from cartlake.llm.fuzzy_lexicon import ObfuscatedTerms, FuzzyLexicon, Match, best_match

SIGNALS = ("hits", "density", "misspelled_hits", "misspelled_density")

QUOTE_WINDOW = 12
CUE_WINDOW = 4

# Cue words for reported speech and for direct address (en, de, fr, es).
REPORTING_CUES = frozenset(
    "said says wrote writes called calling shouted quote quoted word term slur insult "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra".split()
)
ADDRESSING_CUES = frozenset(
    "you your you're yourself du dich dein tu toi vous eres tú".split()
)

_QUOTED, _REPORTED, _ADDRESSED = 0.1, 0.4, 1.5
_QUOTE_CHARS = "\"'“”„‘’«»"
_EDGE_PUNCTUATION = string.punctuation + _QUOTE_CHARS + "¡¿…–—"

# Token delimiters. Excludes characters that may substitute for a letter, as in "id!ot".
_SEPARATORS = b",.;:?/\\|()[]{}<>=_-"
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class Lexicon:
    """A lexicon of lowercase abusive terms.

    Attributes:
        strengths: For each term, the probability that it is abusive.
        harmless: An allowlist of ordinary words that resemble a term but are not misspellings of it.
    """

    strengths: Mapping[str, float]
    harmless: frozenset[str] = field(default_factory=frozenset)

    @cached_property
    def _automaton(self) -> FuzzyLexicon:
        return FuzzyLexicon(self.strengths)

    @cached_property
    def _disguises(self) -> ObfuscatedTerms:
        return ObfuscatedTerms(self.strengths)

    def _match(self, word: str) -> Match | None:
        fuzzy_match = self._automaton.match(word)
        obfuscated_match = self._disguises.match(word)
        return (
            best_match([fuzzy_match, obfuscated_match])
            if obfuscated_match
            else fuzzy_match
        )

    def matches(self, terms: pa.Array) -> dict[int, Match]:
        """Return the lexicon matches in ``terms``, keyed by index."""
        words = terms.to_numpy(zero_copy_only=False)
        return {
            index: match
            for index, match in enumerate(map(self._match, words))
            if match and not (match.edits and words[index] in self.harmless)
        }

    def __reduce__(self) -> tuple:
        return Lexicon, (self.strengths, self.harmless)


class Tokens:
    """Dictionary-encoded word tokens for a batch of texts.

    Attributes:
        written: A flat array of raw tokens, including leading and trailing punctuation.
        bounds: The start and end offsets of each text's tokens in ``written``.
        terms: The distinct tokens, lowercased and stripped of that punctuation.
        codes: The index into ``terms`` for each raw token.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = strings_to_buffers(texts)
        space_delimited = np.frombuffer(
            data.tobytes().translate(_SEPARATORS_TO_SPACES), np.uint8
        )
        words = split_words(strings_from_buffers(space_delimited, text_offsets))
        encoded_words = pc.dictionary_encode(words.values)
        terms = pc.dictionary_encode(
            pc.utf8_trim(pc.utf8_lower(encoded_words.dictionary), _EDGE_PUNCTUATION)
        )
        self.written = words.values
        self.bounds = words.offsets.to_numpy()
        self.terms = terms.dictionary
        self.codes = terms.indices.to_numpy()[encoded_words.indices.to_numpy()]


def compute_abuse_signals(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of :data:`SIGNALS` per text, with all zeros if the text has no matches.

    Each match is weighted by its term's strength times :func:`score_context`. The features are the
    log-scaled total weight and weight per 100 words, then the contribution of misspellings to each.
    """
    tokens = Tokens(texts)
    matches = lexicon.matches(tokens.terms)
    hit_indices = np.flatnonzero(np.isin(tokens.codes, list(matches)))
    weight_sums = np.zeros((len(texts), 2))
    for index, row in zip(
        hit_indices.tolist(), np.searchsorted(tokens.bounds, hit_indices, "right") - 1
    ):
        start = max(index - QUOTE_WINDOW, tokens.bounds[row])
        end = min(index + QUOTE_WINDOW + 1, tokens.bounds[row + 1])
        window = tokens.written[start:end].to_numpy(zero_copy_only=False).tolist()
        match = matches[tokens.codes[index]]
        weight_sums[row, min(match.edits, 1)] += match.strength * score_context(
            window, index - start
        )
    length_norm = np.maximum(np.diff(tokens.bounds) / 100, 1)[:, None]
    exact_signals, total_signals = (
        np.log1p(np.hstack([weight, weight / length_norm]))
        for weight in (weight_sums[:, :1], weight_sums.sum(axis=1, keepdims=True))
    )
    return np.hstack([total_signals, total_signals - exact_signals])


def score_context(window: Sequence[str], word_index: int) -> float:
    """Score whether the word at ``word_index`` is used directly or only mentioned; 1 is neutral.

    Enclosing quotes and nearby reported-speech cues lower the score. Direct address raises it,
    unless the word is quoted.
    """
    context_words = window[
        max(word_index - CUE_WINDOW, 0) : word_index + CUE_WINDOW + 1
    ]
    cues = {word.lower().strip(_EDGE_PUNCTUATION) for word in context_words}
    score = _REPORTED if cues & REPORTING_CUES else 1.0
    if _is_quoted(window, word_index):
        return score * _QUOTED
    return _ADDRESSED if cues & ADDRESSING_CUES else score


def _is_quoted(window: Sequence[str], word_index: int) -> bool:
    """Check whether the word at ``word_index`` is within a pair of quotation marks."""
    quote_start = None
    for index, word in enumerate(window):
        was_open = quote_start is not None
        if not was_open and word[0] in _QUOTE_CHARS:
            quote_start = index
        if (
            quote_start is not None
            and word[-1] in _QUOTE_CHARS
            and (was_open or len(word) > 1)
        ):
            if quote_start <= word_index <= index:
                return True
            quote_start = None
    return False
