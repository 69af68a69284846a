"""Text corpus preprocessing for language model training.

| Module | What it does |
|---|---|
| ``quality_rules`` | Filters low-quality text with a rule cascade ordered by rejections per cost |
| ``language_id`` | Detects a text's language from its n-gram rank profile |
| ``context_mixing``, ``unigram`` | Score texts in bits per byte, with a unigram baseline |
| ``secret_scan`` | Detects credentials and separates copied examples from likely live secrets |
| ``toxicity`` | Detects abusive terms, including misspellings, and weights them by context |
| ``exact_dedup``, ``simhash`` | Group exact duplicates and near-duplicates |
| ``mixing`` | Samples blocks of words from sources in given proportions |
| ``packing`` | Packs tokenized documents into as few fixed-length sequences as it can |
| ``token_records`` | Writes and reads checksummed files of token IDs |

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, each input row produces one output row (even with null IDs
or duplicate rows), other columns are ignored regardless of name, and empty input produces empty
output. ``queries`` applies each operator to a directory of Parquet tables.
"""
