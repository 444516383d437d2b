"""Language identification by compression.

Each language has a Zstandard raw-content dictionary made of sample text.  A
text is encoded once per language, and the language whose dictionary gives the
smallest encoding is chosen.  Only letters count: case, digits and punctuation
say little about a language and would drown it in shouted or tabular text.  Long texts are encoded in blocks, each of which
starts from the dictionary again: otherwise a long text would soon be
compressed by its own past and the dictionaries would stop mattering.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import in_fold

UNDETERMINED = "und"
SAMPLE_TEXTS = 200
DICTIONARY_BYTES = 1 << 17
BLOCK_BYTES = 1 << 12
LEVEL = 4
# A margin narrower than this many bytes is no decision.
MIN_MARGIN_BYTES = 1

_NOT_LETTERS = regex.compile(r"\P{L}+")


def letters(text: str) -> bytes:
    """The different words of a text in order, lower-cased, letters only, separated by single spaces.

    A repeated word is no new evidence, and would compress to nothing anyway.
    """
    return " ".join(dict.fromkeys(_NOT_LETTERS.sub(" ", text.lower()).split())).encode(errors="replace")


def learn_dictionaries(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS,
                       dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """One dictionary per value of ``lang``, from about ``sample_texts`` texts each.

    The sample is drawn by a hash of the text, so it does not depend on the
    order or number of partitions.  Rows with a NULL text or language teach nothing.
    """
    docs = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_texts / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    texts: dict[str, list[bytes]] = {lang: [] for lang in sorted(counts)}
    for row in docs.where(draw < share[F.col("lang")]).distinct().collect():
        texts[row["lang"]].append(letters(row["text"]))
    return {lang: _interleave(sorted(own), dictionary_bytes) for lang, own in texts.items() if any(own)}


def _interleave(texts: list[bytes], size: int, piece: int = 512) -> bytes:
    """Pieces of all texts in turn until ``size`` is reached, so one long text cannot fill a dictionary."""
    out, total = [], 0
    for start in range(0, max(map(len, texts)), piece):
        for text in texts:
            if start < len(text) and total < size:
                out.append(text[start:start + piece])
                total += len(out[-1])
    return b"".join(out)[:size]


class LanguageCoder:
    """Encodes texts with every language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = LEVEL):
        self.languages = np.array(list(dictionaries), dtype=object)
        self._coders = []
        for content in dictionaries.values():
            prepared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            prepared.precompute_compress(level=level)
            self._coders.append(zstandard.ZstdCompressor(dict_data=prepared, write_content_size=False,
                                                         write_checksum=False, write_dict_id=False))

    def sizes(self, data: bytes) -> list[int]:
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        return [sum(len(coder.compress(block)) for block in blocks) for coder in self._coders]


def identify(spark: SparkSession, dictionaries: dict[str, bytes], text: Column) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``accepted`` for each text.

    ``lang_pred`` is ``und`` if the text is NULL or has no letter, and also if
    no language was learned.  ``score`` weighs each byte saved as one bit of
    evidence; languages that tie share it and the first by name is named.
    ``accepted`` is false for ``und`` and when the runner-up needs less than
    one byte more.
    """
    shared = spark.sparkContext.broadcast(dictionaries)

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = LanguageCoder(shared.value)
        for texts in batches:
            rows = []
            for value in texts:
                data = letters(value.as_py() or "")
                if not data or not shared.value:
                    rows.append((UNDETERMINED, 0.0, False))
                    continue
                sizes = np.array(coder.sizes(data))
                best = int(sizes.argmin())
                behind = sizes - sizes[best]
                margin = np.partition(behind, 1)[1] if len(sizes) > 1 else MIN_MARGIN_BYTES
                rows.append((coder.languages[best], 1.0 / float(np.exp2(-behind.astype(float)).sum()),
                             bool(margin >= MIN_MARGIN_BYTES)))
            languages, scores, accepted = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(accepted, pa.bool_())], ["lang_pred", "score", "accepted"])

    return predict(text)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    dictionaries = learn_dictionaries(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identify(spark, dictionaries, F.col("text")).alias("r"))
            .select("doc_id", "held_out", "r.*"))
