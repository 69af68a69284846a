"""Finding credentials and judging them by who owns them, in built-in functions only.

Patterns cannot tell a leaked key from the sample key of a tutorial. The corpus can: an example is
copied by many unrelated owners, while a live credential stays with one, however many of that
owner's repositories hold it. Texts are read once. After that only positions and SHA-256 hashes of
the candidates are stored and shuffled, never a secret itself.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.corpus import text_or_empty
from cartlake.llm.frames import join_lookup, with_row_id, stored

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class SecretKind:
    """A kind of candidate, matched leftmost first and without overlap within the kind.

    Attributes:
        value_group: The group that holds the secret itself. A span covers the whole match.
        min_length: Matches with a shorter value are dropped.
        base: Whether it is reported whatever its verdict. Others must look live.
    """

    name: str
    pattern: str
    value_group: int = 0
    min_length: int = 0
    base: bool = False


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Three generic shapes, then the published formats of widely used credentials.
SECRET_KINDS = (
    SecretKind("assign", _ASSIGNMENT_PATTERN, value_group=2, min_length=6, base=True),
    SecretKind("access", r"AKIA[A-Z0-9]{16,}", base=True),
    SecretKind("hex", r"[0-9a-f]{24,}", base=True),
    SecretKind(
        "prefixed",
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    SecretKind("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    SecretKind("bearer", r"Bearer\x20+([A-Za-z0-9+/_.=~-]{20,})", value_group=1),
    SecretKind("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)@", value_group=1),
    SecretKind(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,}+)-----END [A-Z ]+-----",
        value_group=1,
    ),
)

# What people write where a real value is to be filled in.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{6}|^123456\d*$"
_MIN_DISTINCT_CHARACTERS = 5


def scan_secrets(
    docs: DataFrame,
    owner: Column | str,
    repository: Column | str,
    example_owners: int = 3,
) -> DataFrame:
    """``doc_id`` and its ``findings``, by start and then in the order of :data:`KINDS`.

    A finding has ``start`` and ``end`` (code points from 0, end exclusive), ``kind``, ``base``,
    ``value_hash``, the corpus-wide ``n_owners`` and ``n_repositories`` of its value, and a
    ``verdict``: ``example`` from ``example_owners`` owners on, otherwise ``live`` if the value
    looks random and ``placeholder`` if it does not. All null owners count as one owner, and an
    owner's null repositories as one repository. A null or empty text has no findings.
    """
    matches = F.concat(
        *(_matches(F.col("text"), number) for number in range(len(SECRET_KINDS)))
    )
    rows = docs.select("doc_id", owner, repository, text_or_empty())
    rows = rows.toDF("doc_id", "owner", "repository", "text")
    scanned = with_row_id(rows.withColumn("matches", matches).drop("text"))
    candidates = stored(_locate_candidates(scanned))
    owned = join_lookup(
        candidates, stored(count_owners(candidates)), ["value_hash"], spread_by="row"
    )

    verdict = (
        F.when(F.col("n_owners") >= example_owners, EXAMPLE)
        .when(F.col("looks_random"), LIVE)
        .otherwise(PLACEHOLDER)
    )
    judged = owned.withColumns(
        {
            "kind": F.lit([kind.name for kind in SECRET_KINDS])[F.col("kind_number")],
            "base": F.lit([kind.base for kind in SECRET_KINDS])[F.col("kind_number")],
            "verdict": verdict,
        }
    )
    place = ("start", "kind_number", "end", "kind", "base")
    finding = F.struct(*place, "value_hash", "n_owners", "n_repositories", "verdict")
    found = (
        judged.where(F.col("base") | (F.col("verdict") == LIVE))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )
    return scanned.join(found, "row", "left").select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def count_owners(candidates: DataFrame) -> DataFrame:
    """The distinct owners and repositories of each ``value_hash``.

    Each step groups by fewer columns and sums before its shuffle, so a value that is in every
    document never gathers in one task.
    """
    return (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )


def _matches(text: Column, number: int) -> Column:
    """A kind's matches, each with the length of the text between it and the match before."""
    kind = SECRET_KINDS[number]
    pattern = F.lit(kind.pattern)

    def describe(match: Column, before: Column) -> Column:
        value = F.regexp_extract(match, kind.pattern, kind.value_group)
        varied = (
            F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
        )
        is_no_word = value.rlike("[0-9]|[a-z][A-Z]")
        return F.struct(
            F.lit(number).alias("kind_number"),
            F.length(before).alias("skipped"),
            F.length(match).alias("length"),
            F.when(F.length(value) >= kind.min_length, F.sha2(value, 256)).alias(
                "value_hash"
            ),
            (varied & is_no_word & ~value.rlike(_PLACEHOLDER_PATTERN)).alias(
                "looks_random"
            ),
        )

    between = F.split(text, kind.pattern)
    described = F.zip_with(F.regexp_extract_all(text, pattern, 0), between, describe)
    without_rest = F.filter(described, lambda match: F.isnotnull(match["length"]))
    return F.when(text.rlike(kind.pattern), without_rest).otherwise(F.array())


def _locate_candidates(scanned: DataFrame) -> DataFrame:
    """One row per candidate. Its end is the sum of all that its kind skipped and matched so far."""
    rows = scanned.select("row", "owner", "repository", F.posexplode("matches"))
    so_far = Window.partitionBy("row", "kind_number").orderBy("pos")
    return (
        rows.select("row", "owner", "repository", "pos", "col.*")
        .withColumn("end", F.sum(F.col("skipped") + F.col("length")).over(so_far))
        .withColumn("start", F.col("end") - F.col("length"))
        .where(F.isnotnull("value_hash"))
        .drop("pos", "skipped", "length")
    )
