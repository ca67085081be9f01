"""How many tokens each text has, without keeping the ids.

Texts go through the tokenizer in batches of about equal size in characters, so
neither many long texts nor one very long one decides how much memory a task
takes. A long text is cut where no token can reach across, and the lengths of
its parts are added up. Only the numbers return from the Python workers.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PART_CHARS = 1 << 16  # a longer text is cut into parts of about this length
BATCH_CHARS = 1 << 19  # characters that are encoded together

# Byte-level tokenizers split a text before a space or line break that follows a
# letter, digit or ASCII mark, whatever stands around them.
_CUT = re.compile(r"(?<=[^\W_]|[!-/:-@\[-`{-~])(?=[ \n])")

_TOKENIZERS: dict[str, Tokenizer] = {}


def _tokenizer(text: str) -> Tokenizer:
    """The tokenizer of a JSON text, built once per process; each task has one core."""
    if text not in _TOKENIZERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _TOKENIZERS.clear()
        _TOKENIZERS[text] = Tokenizer.from_str(text)
    return _TOKENIZERS[text]


def can_cut(tokenizer: str) -> bool:
    """Whether texts may be cut at ``_CUT``: byte-level splitting, nothing normalised, no added token with a space."""
    about = json.loads(tokenizer)
    step = about["pre_tokenizer"] or {}
    plain = step.get("type") == "ByteLevel" and step["use_regex"] and not step["add_prefix_space"] and not about["normalizer"]
    return plain and not any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in about["added_tokens"])


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` cut at the first safe place after every ``size`` characters."""
    at = 0
    while len(text) - at > size:
        cut = _CUT.search(text, at + size)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, col: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to ``docs``.

    ``tokenizer`` is the text of a tokenizers JSON file. No begin, end or other
    special ids are added; special strings inside a text count as the library
    reads them by default. Null and empty texts have no tokens. All other
    columns and repeated rows stay; columns with the new names are replaced.
    """
    cuts = can_cut(tokenizer)

    def lengths(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = _tokenizer(tokenizer)
        for texts in columns:
            totals = [0] * len(texts)
            batch, owners, held = [], [], 0

            def add_up() -> None:
                for row, found in zip(owners, library.encode_batch_fast(batch, add_special_tokens=False), strict=True):
                    totals[row] += len(found)

            for row, text in enumerate(texts):
                text = text.as_py() or ""
                for part in parts(text) if cuts else [text]:
                    batch.append(part)
                    owners.append(row)
                    held += len(part)
                    if held >= BATCH_CHARS:
                        add_up()
                        batch, owners, held = [], [], 0
            add_up()
            yield pa.array(totals, pa.int64())

    counted = docs.withColumn("n_tokens", F.arrow_udf(lengths, "long")(F.col(col)))
    return counted.withColumns({
        "n_bytes": F.coalesce(F.octet_length(col), F.lit(0)).cast("long"),
        "over_limit": F.col("n_tokens") > limit,
    })
