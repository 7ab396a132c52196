"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language is represented by a
zstandard raw-content dictionary made of excerpts of labelled texts. A text is compressed once per
language, and the language with the smallest output wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Excerpts that represent a language, and characters in each: at most 128 Ki characters a language.
EXCERPTS = 256
EXCERPT_CHARS = 512
#: Texts are compressed in blocks of this many bytes, so the dictionary stays in the window.
BLOCK = 16384
#: The runner-up must need at least this share more bytes than the winner.
MIN_MARGIN = 0.002
UNDETERMINED = "und"

RESULT = T.StructType([
    T.StructField("lang_pred", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rejected", T.BooleanType()),
])

# Lower-case ASCII letters and all bytes of non-ASCII characters stay; the rest separates words.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _words(text: str) -> bytes:
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Dictionary bytes per language, from a bounded sample of the labelled rows.

    Rows are dealt into ``EXCERPTS`` slots per language by a hash of the text, and each slot gives
    one excerpt of ``EXCERPT_CHARS`` characters from a hashed position. The driver receives at
    most that much text per language. Rows without text or label are not used.
    """
    mark = F.xxhash64(F.col(text), F.lit(1))
    span = F.greatest(F.length(text) - EXCERPT_CHARS, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64(F.col(text), F.lit(2)), span) + 1).cast("int")
    picked = (
        labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
        .select(
            F.col(lang).alias("lang"),
            F.pmod(mark, F.lit(EXCERPTS)).alias("slot"),
            mark.alias("mark"),
            F.substr(F.col(text), start, F.lit(EXCERPT_CHARS)).alias("excerpt"),
        )
        .groupBy("lang", "slot")
        .agg(F.min_by("excerpt", "mark").alias("excerpt"))
        .orderBy("lang", "slot")
    )
    found: dict[str, list[bytes]] = {}
    for row in picked.toLocalIterator():
        found.setdefault(row["lang"], []).append(_words(row["excerpt"]))
    return {name: b" ".join(parts) for name, parts in found.items() if any(parts)}


class _Encoder:
    def __init__(self, dictionaries: dict[str, bytes]):
        settings = zstandard.ZstdCompressionParameters(
            window_log=18, chain_log=17, hash_log=17, min_match=4, search_log=4,
            strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        self.by_lang = {}
        for name, content in sorted(dictionaries.items()):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=settings)
            self.by_lang[name] = zstandard.ZstdCompressor(dict_data=data, compression_params=settings)

    def sizes(self, words: bytes) -> dict[str, int]:
        blocks = [words[at:at + BLOCK] for at in range(0, len(words), BLOCK)]
        return {name: sum(len(own.compress(b)) for b in blocks) for name, own in self.by_lang.items()}

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        if text is None or not self.by_lang or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        words = _words(text)
        sizes = self.sizes(words)
        ranked = sorted(sizes, key=sizes.get)
        if len(ranked) == 1:
            return ranked[0], 1.0, False
        if sizes[ranked[0]] == sizes[ranked[1]]:
            # Sizes are whole bytes, so short texts tie. The tails of every 64 words, one per word, tell more.
            parts = words.split()
            for k in range(len(parts)):
                for name, more in self.sizes(b" ".join(parts[k:k - k % 64 + 64])).items():
                    sizes[name] += more
            ranked = sorted(sizes, key=sizes.get)
        best, second = sizes[ranked[0]], sizes[ranked[1]]
        margin = 1 - best / second
        return ranked[0], margin, margin < MIN_MARGIN


def classify_languages(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with its language.

    ``lang_pred`` is the language whose dictionary compresses the whole text smallest, ``score``
    the share of bytes saved against the runner-up, and ``rejected`` is true when that margin is
    below ``MIN_MARGIN``. A null text, a text without letters, and any text when no language was
    learnt give ``und``, 0 and rejected. With one language learnt the score is 1.
    """

    @F.arrow_udf(RESULT)
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(dictionaries)
        for texts in batches:
            found = [encoder.classify(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*found) if found else ((), (), ()),
                                                (pa.string(), pa.float64(), pa.bool_()))],
                names=RESULT.names,
            )

    found = docs.select(F.struct("*").alias("doc"), classify(F.col(text)).alias("found"))
    return found.select("doc", "found.*")
