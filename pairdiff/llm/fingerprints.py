"""One-permutation MinHash fingerprints of texts, as SQL expressions.

Every word shingle is hashed once; the hash's high bits choose a bin and each
bin keeps its smallest hash.  An empty bin takes over the value of a random
filled one (a draw of its own, repeated until it hits), which keeps the
estimate unbiased for short texts.  A fingerprint stores four low-order bits
of each bin as one hexadecimal digit; ``likeness`` corrects for digits that
agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS_LOG2 = 8
BINS = 1 << BINS_LOG2
SHINGLE = 5
DRAWS = 16


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _bin(h: Column) -> Column:
    return (F.shiftright(h, 64 - BINS_LOG2) + BINS // 2).cast("int")


def with_fingerprints(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``df`` with a fingerprint for each text column; ``texts`` maps new names to text columns.

    Equal texts have equal fingerprints.  A text of fewer than five words is
    one shingle; a null text or one without words has the fingerprint ''.
    """
    words = df.withColumns({f"_w_{k}": _words(F.coalesce(F.col(c), F.lit(""))) for k, c in texts.items()})
    hashes = words.withColumns({f"_h_{k}": _shingle_hashes(F.col(f"_w_{k}")) for k in texts})
    filled = hashes.withColumns({f"_f_{k}": _bin_minima(F.col(f"_h_{k}")) for k in texts})
    cells = filled.withColumns({f"_c_{k}": _cells(F.col(f"_f_{k}")) for k in texts})
    done = cells.withColumns({k: _densified(F.col(f"_c_{k}"), F.col(f"_f_{k}")) for k in texts})
    return done.drop(*[f"_{x}_{k}" for x in "whfc" for k in texts])


def _shingle_hashes(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
    hashed = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))
    return F.when(F.size(words) > 0, F.sort_array(hashed))


def _bin_minima(hashes: Column) -> Column:
    """The first hash of each bin; sorted hashes keep a bin's together."""
    return F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1))))


def _cells(minima: Column) -> Column:
    """One entry for each bin: its digit, or null where it is empty."""
    digit = lambda h: F.lower(F.hex(h.bitwiseAND(F.lit(15))))
    before = lambda i: F.when(i == 0, F.lit(-1)).otherwise(_bin(F.get(minima, i - 1)))
    return F.flatten(
        F.transform(
            minima,
            lambda h, i: F.concat(
                F.array_repeat(F.lit(None).cast("string"), _bin(h) - before(i) - 1), F.array(digit(h))
            ),
        )
    )


def _densified(cells: Column, minima: Column) -> Column:
    """Fill each empty bin from a filled one, drawn at random for that bin alone."""

    def drawn(j: Column) -> Column:
        tries = [F.get(cells, F.pmod(F.xxhash64(j, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(DRAWS)]
        # Few bins are filled where all draws miss: the least of their hashes with j is one more fair draw.
        rest = F.array_min(F.transform(minima, lambda h: F.struct(F.xxhash64(j, _bin(h)), h.alias("h"))))["h"]
        return F.coalesce(F.get(cells, j), *tries, F.lower(F.hex(rest.bitwiseAND(F.lit(15)))))

    dense = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), drawn), "")
    return F.when(cells.isNull(), F.lit("")).otherwise(dense)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints' texts, from 0 to 1.

    Texts without words are like each other and unlike all others.
    """
    equal = F.aggregate(
        F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x
    )
    chance = 1 / 16
    corrected = (equal / BINS - chance) / (1 - chance)
    return (
        F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.greatest(corrected, F.lit(0.0)))
    )


def edit_likeness(docs: DataFrame, folder: str) -> DataFrame:
    """Fingerprint documents and their edited texts and compare them.

    ``docs`` has doc_id, text, edited_text and next_id, the doc_id of the
    document to compare with; where several rows have that id, the smallest
    fingerprint counts.  Fingerprints are written below ``folder`` first, so
    each text is hashed once.
    """
    marked = with_fingerprints(docs, {"fingerprint": "text", "edited_fingerprint": "edited_text"})
    path = f"{folder}/fingerprints"
    marked.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")).cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "next_id",
    ).write.parquet(path)
    done = docs.sparkSession.read.parquet(path)
    others = done.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_fingerprint"))
    return done.join(others, "next_id", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.coalesce("next_fingerprint", F.lit(""))).alias("near_next"),
    )
