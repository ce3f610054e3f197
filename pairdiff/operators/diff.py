"""Keyed and keyless comparison of a source and a target table.

:func:`compare` gives whole rows, :func:`table_diff` and :func:`classify` only
say what happened to each key.  All of them classify every key of either side as ``insert`` (source only), ``delete`` (target only), ``update`` (both,
some column differs), ``identical`` (both, equal) or ``conflict`` (a side
holds two or more different rows for the key).

Plan shape, per side: one ``groupBy(keys)`` with ``min`` and ``max`` of the
row - as a struct where whole rows are asked for, else of fixed-width numbers:
texts are replaced by two 64-bit hashes with different seeds before anything
is grouped, so no text is sorted or shuffled.  The aggregate runs partially on every executor before the
shuffle, so exact repeated rows - however many copies of one hot row - are
collapsed before they move; ``min <=> max`` tells a clean key from a
conflicting one.  Both
aggregates come out hash-partitioned on the key, so the full outer join that
follows needs no further exchange: one shuffle per side in total.

Values compare typed and null-safe: null equals null, null differs from the
empty string, strings compare by exact code points (case, spaces and
Unicode form all count), timestamps to the microsecond.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairdiff.functions.names import col, cols
from pairdiff.functions.text import text_form
from pairdiff.sources.tables import SchemaMismatchError


INSERT, DELETE, UPDATE, IDENTICAL, CONFLICT = "insert", "delete", "update", "identical", "conflict"
CHANGE_OPS = (INSERT, DELETE, UPDATE)

# Size of a key filter: 2 MB of bits, however many keys it stands for.
FILTER_BITS = 1 << 24


@dataclass(frozen=True)
class Aligned:
    """Source and target restricted to the source's columns, in source order."""

    source: DataFrame
    target: DataFrame
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    target_only: tuple[str, ...]

    @property
    def values(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.keys)

    @property
    def types(self) -> dict[str, T.DataType]:
        return {f.name: f.dataType for f in self.source.schema.fields}


def check_keys(keys: Sequence[str]) -> tuple[str, ...]:
    if isinstance(keys, str):
        keys = [keys]
    if not keys:
        raise ValueError("a keyed comparison needs at least one key column")
    return tuple(keys)


def _check_comparable(name: str, dtype: T.DataType) -> None:
    if isinstance(dtype, (T.MapType, T.VariantType)):
        raise SchemaMismatchError(f"column {name}: {dtype.simpleString()} values cannot be compared")


def align(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str] = (),
    check_types: bool = True,
) -> Aligned:
    """Select the source's columns on both sides, matching names case-insensitively.

    A source column missing from the target, or present with another type,
    fails with an error naming it.  Target-only columns are ignored by the
    comparison and reported in ``target_only``.
    """
    keys = tuple(keys)
    src_names = {c.lower(): c for c in source.columns}
    missing_keys = [k for k in keys if k.lower() not in src_names]
    if missing_keys:
        raise SchemaMismatchError(f"key column(s) not in source: {', '.join(missing_keys)}")
    keys = tuple(src_names[k.lower()] for k in keys)
    tgt_fields = {f.name.lower(): f for f in target.schema.fields}
    src_fields = source.schema.fields
    missing = [f.name for f in src_fields if f.name.lower() not in tgt_fields]
    if missing:
        raise SchemaMismatchError(f"column(s) missing in target: {', '.join(missing)}")
    if check_types:
        bad = [
            f"{f.name} ({f.dataType.simpleString()} vs {tgt_fields[f.name.lower()].dataType.simpleString()})"
            for f in src_fields
            if f.dataType != tgt_fields[f.name.lower()].dataType
        ]
        if bad:
            raise SchemaMismatchError(f"column type(s) differ: {', '.join(bad)}")
    for f in src_fields:
        _check_comparable(f.name, f.dataType)
    names = tuple(f.name for f in src_fields)
    tgt = target.select(*[col(tgt_fields[c.lower()].name).alias(c) for c in names])
    src_lower = set(src_names)
    target_only = tuple(f.name for f in target.schema.fields if f.name.lower() not in src_lower)
    return Aligned(source, tgt, names, keys, target_only)


def keys_present(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [col(k).isNotNull() for k in keys])


def _filter_place(keys: Sequence[str]) -> tuple[Column, Column]:
    """The word of a key filter that a key falls in, and its bit there."""
    place = F.xxhash64(*cols(keys)).bitwiseAND(FILTER_BITS - 1)
    return F.shiftright(place, 6), place.bitwiseAND(63).cast("int")


def key_filter(found: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A bitmap of the hashed keys of ``found``, small enough for every task to hold.

    With it, :func:`near_keys` picks rows where they are read, so that only
    these are shuffled.
    """
    word, bit = _filter_place(keys)
    bits = found.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_bit"))
    return F.broadcast(bits.groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))


def near_keys(df: DataFrame, keys: Sequence[str], near: DataFrame, how: str = "left_semi") -> DataFrame:
    """All rows of ``df`` whose key is in the filter ``near``, and a few others that share a bit with one.

    ``how="left_anti"`` gives the remaining rows, none of whose keys is in the filter.
    """
    word, bit = _filter_place(keys)
    return df.join(near, (word == F.col("_word")) & (F.getbit(F.col("_bits"), bit) == 1), how)


def collapse(df: DataFrame, keys: Sequence[str], values: Sequence[str], tag: str) -> DataFrame:
    """One row per non-null key: the key, ``<tag>_row`` and ``<tag>_conflict``.

    ``<tag>_row`` is the key's row (as a struct of the value columns) when
    all its rows are copies of one another; ``<tag>_conflict`` is true when
    the key has two or more different rows.
    """
    clean = df.where(keys_present(keys))
    if values:
        row = F.struct(*cols(values))
        g = clean.groupBy(*cols(keys)).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        return g.select(
            *cols(keys),
            F.col("_lo").alias(f"{tag}_row"),
            (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias(f"{tag}_conflict"),
        )
    g = clean.groupBy(*cols(keys)).agg(F.count(F.lit(1)).alias("_n"))
    return g.select(*cols(keys), F.struct(F.lit(True).alias("present")).alias(f"{tag}_row"), F.lit(False).alias(f"{tag}_conflict"))


def _full_struct(names: Sequence[str], keys: Sequence[str], row: str) -> Column:
    return F.struct(*[(col(c) if c in keys else F.col(row)[c]).alias(c) for c in names])


def compare(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    include_conflicts: bool = False,
    include_identical: bool = True,
) -> DataFrame:
    """The change set of ``target`` against ``source`` on ``keys``.

    Columns: the key columns, ``op``, ``changed`` (differing column names in
    schema order, empty unless ``update``), ``src`` and ``tgt`` (whole rows as
    structs; null on the side that lacks the key).  Rows with a null key
    part are left out; exact repeats count once.  Conflicting keys are left
    out unless ``include_conflicts`` is set, in which case their ``op`` is
    ``conflict``.
    """
    keys = check_keys(keys)
    a = align(source, target, keys)
    return compare_aligned(a, include_conflicts, include_identical)


def compare_aligned(a: Aligned, include_conflicts: bool = False, include_identical: bool = True) -> DataFrame:
    keys, values, names = a.keys, a.values, a.columns
    ps = collapse(a.source, keys, values, "s").withColumn("s_in", F.lit(True))
    pt = collapse(a.target, keys, values, "t").withColumn("t_in", F.lit(True))
    j = ps.join(pt, list(keys), "full_outer")
    s_in = F.col("s_in").isNotNull()
    t_in = F.col("t_in").isNotNull()
    conflict = F.coalesce(F.col("s_conflict"), F.lit(False)) | F.coalesce(F.col("t_conflict"), F.lit(False))
    if values:
        diffs = [(v, ~F.col("s_row")[v].eqNullSafe(F.col("t_row")[v])) for v in values]
        any_diff = reduce(lambda x, y: x | y, [d for _, d in diffs])
        changed_all = F.filter(F.array(*[F.when(d, F.lit(v)) for v, d in diffs]), lambda x: x.isNotNull())
    else:
        any_diff = F.lit(False)
        changed_all = F.array().cast("array<string>")
    op = (
        F.when(conflict, F.lit(CONFLICT))
        .when(~t_in, F.lit(INSERT))
        .when(~s_in, F.lit(DELETE))
        .when(any_diff, F.lit(UPDATE))
        .otherwise(F.lit(IDENTICAL))
    )
    out = j.select(
        *cols(keys),
        op.alias("op"),
        F.when(s_in & t_in & ~conflict & any_diff, changed_all)
        .otherwise(F.array().cast("array<string>"))
        .alias("changed"),
        F.when(s_in, _full_struct(names, keys, "s_row")).alias("src"),
        F.when(t_in, _full_struct(names, keys, "t_row")).alias("tgt"),
    )
    if not include_conflicts:
        out = out.where(F.col("op") != CONFLICT)
    if not include_identical:
        out = out.where(F.col("op") != IDENTICAL)
    return out


def _text_hashes(columns: Sequence[Column]) -> list[Column]:
    """Two hashes with different seeds; together two unequal inputs agree once in 2^128."""
    return [F.xxhash64(F.lit(seed), *columns) for seed in (0, 1)]


def _null_flags(names: Sequence[str]) -> list[Column]:
    """Which columns are null, one bit each, 60 columns a number."""
    flags = [F.when(col(n).isNull(), F.lit(1 << i % 60)).otherwise(F.lit(0)).cast("bigint") for i, n in enumerate(names)]
    return [reduce(lambda x, y: x + y, flags[i : i + 60]) for i in range(0, len(flags), 60)]


def _join_images(a: Aligned, images: Sequence[Column], carry: Sequence[str] = ()) -> tuple[DataFrame, Column]:
    """One row per non-null key of either side with its images, and the key's ``op``.

    ``images`` are expressions over a row that differ when rows do; a key whose
    smallest and largest image differ has different rows, a conflict.  The
    result has the columns ``s_0``, ``s_1``, ... and ``t_0``, ... in the order of
    ``images``, then ``s_<name>`` and ``t_<name>`` for the columns to carry.
    """
    labels = [str(i) for i in range(len(images))]

    def side(df: DataFrame, tag: str) -> DataFrame:
        rows = df.where(keys_present(a.keys)).select(
            *cols(a.keys),
            *[image.alias(f"_image_{i}") for i, image in zip(labels, images)],
            *[col(c).alias(f"_carry_{c}") for c in carry],
        )
        per_key = rows.groupBy(*cols(a.keys)).agg(
            F.lit(True).alias(f"{tag}_in"),
            F.count(F.lit(1)).alias(f"{tag}_rows"),
            *[F.min(f"_image_{i}").alias(f"{tag}_{i}") for i in labels],
            *[F.max(f"_image_{i}").alias(f"_high_{i}") for i in labels],
            *[F.min(col(f"_carry_{c}")).alias(f"{tag}_{c}") for c in carry],
        )
        torn = reduce(lambda x, y: x | y, [~F.col(f"{tag}_{i}").eqNullSafe(F.col(f"_high_{i}")) for i in labels], F.lit(False))
        return per_key.withColumn(f"{tag}_torn", torn).drop(*[f"_high_{i}" for i in labels])

    both = side(a.source, "s").join(side(a.target, "t"), list(a.keys), "full_outer")
    differs = reduce(lambda x, y: x | y, [~F.col(f"s_{i}").eqNullSafe(F.col(f"t_{i}")) for i in labels], F.lit(False))
    op = (
        F.when(F.coalesce("s_torn", F.lit(False)) | F.coalesce("t_torn", F.lit(False)), F.lit(CONFLICT))
        .when(F.col("t_in").isNull(), F.lit(INSERT))
        .when(F.col("s_in").isNull(), F.lit(DELETE))
        .when(differs, F.lit(UPDATE))
        .otherwise(F.lit(IDENTICAL))
    )
    return both, op


def value_digest(names: Sequence[str]) -> list[Column]:
    """The values of some columns as two numbers, ``h0`` and ``h1``, that differ when any value does."""
    return [h.alias(f"h{i}") for i, h in enumerate(_text_hashes([*cols(names), *_null_flags(names)]))]


def row_digest(a: Aligned) -> list[Column]:
    """The whole row as two numbers, ``h0`` and ``h1``, that differ when rows do."""
    nested = [c for c in a.columns if _is_nested(a.types[c])]
    if nested:
        raise SchemaMismatchError(f"nested column(s) have no digest: {', '.join(nested)}")
    return value_digest(a.columns)


def _is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.BinaryType))


def _is_nested(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ArrayType, T.StructType))


def _row_images(a: Aligned) -> list[Column]:
    """A digest of the value columns, and nested ones as they are."""
    nested = [v for v in a.values if _is_nested(a.types[v])]
    plain = [v for v in a.values if v not in nested]
    return [*_text_hashes([*cols(plain), *_null_flags(a.values)]), *cols(nested)] if a.values else []


def classify(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    include_conflicts: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Key columns and ``op`` of every key, from one 128-bit digest a row.

    ``carry`` names value columns to return too, as the structs ``src`` and
    ``tgt``; those of conflicting keys hold the smallest value of each column.
    Nested values are compared as they are, since hashes skip nulls inside them.
    """
    a = align(source, target, check_keys(keys))
    both, op = _join_images(a, _row_images(a), carry)
    sides = [F.struct(*[col(f"{t}_{c}").alias(c) for c in carry]).alias(n) for t, n in (("s", "src"), ("t", "tgt")) if carry]
    out = both.select(*cols(a.keys), op.alias("op"), *sides)
    return out if include_conflicts else out.where(F.col("op") != CONFLICT)


def content_digests(source: DataFrame, target: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """(key, op, h0, h1, carried) of every key that has one row a side: a digest of all columns but the key.

    Digest and carried values are the source's, or the target's where only it
    has the key.
    """
    a = align(source, target, check_keys(keys))
    if not a.values:
        raise ValueError("rows have no content besides their key")
    if any(_is_nested(a.types[v]) for v in a.values):
        raise SchemaMismatchError("nested columns have no digest")
    both, op = _join_images(a, _text_hashes([*cols(a.values), *_null_flags(a.values)]), carry)

    def held(name: str) -> Column:
        return F.when(F.col("s_in"), F.col(f"s_{name}")).otherwise(F.col(f"t_{name}"))

    carried = F.struct(*[held(c).alias(c) for c in carry]) if carry else F.lit(None)
    return both.select(
        F.struct(*cols(a.keys)).alias("key"), op.alias("op"), held("0").alias("h0"), held("1").alias("h1"), carried.alias("carried")
    ).where(F.col("op") != CONFLICT)


def table_diff(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    include_identical: bool = True,
) -> DataFrame:
    """Key columns, ``op`` and ``changed`` for every non-conflicting key.

    Texts are compared by a 128-bit digest each, all other values as they are.
    """
    a = align(source, target, check_keys(keys))
    images: list[Column] = []
    places: dict[str, list[int]] = {}
    for v in a.values:
        own = [F.when(col(v).isNotNull(), h) for h in _text_hashes([col(v)])] if _is_text(a.types[v]) else [col(v)]
        places[v] = list(range(len(images), len(images) + len(own)))
        images += own
    both, op = _join_images(a, images + _null_flags(a.values))
    changed = [
        F.when(reduce(lambda x, y: x | y, [~F.col(f"s_{i}").eqNullSafe(F.col(f"t_{i}")) for i in at]), F.lit(v))
        for v, at in places.items()
    ]
    none = F.array().cast("array<string>")
    names = F.array_compact(F.array(*changed)) if changed else none
    out = both.select(*cols(a.keys), op.alias("op"), F.when(op == UPDATE, names).otherwise(none).alias("changed"))
    return out.where(F.col("op") != CONFLICT if include_identical else ~F.col("op").isin(CONFLICT, IDENTICAL))


def compare_changes(a: Aligned) -> DataFrame:
    """The change set of :func:`compare` without identical keys, which needs far fewer whole rows.

    Keys are classified by row digests; whole rows are then shuffled, sorted
    and compared for the changed keys and the few that a filter can't tell from them.
    """
    if not a.values:
        return compare_aligned(a, include_identical=False)
    changed = classify(a.source, a.target, a.keys).where(F.col("op") != IDENTICAL).select(*cols(a.keys))
    near = key_filter(changed, a.keys)
    source, target = (near_keys(df, a.keys, near) for df in (a.source, a.target))
    return compare_aligned(replace(a, source=source, target=target), include_identical=False)


def conflict_keys(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that hold two or more different rows on either side."""
    keys = check_keys(keys)
    return classify(source, target, keys, include_conflicts=True).where(F.col("op") == CONFLICT).select(*cols(keys))


def _target_keys(a: Aligned) -> DataFrame:
    return a.target.select(*cols(a.keys)).where(keys_present(a.keys)).distinct()


def rows_to_insert(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct source rows whose key does not occur in the target (anti join).

    A key with two different source rows contributes both.  Source rows with
    a null key part match nothing in the target, so they are inserts too.
    """
    keys = check_keys(keys)
    a = align(source, target, keys)
    null_keyed = a.source.where(~keys_present(keys))
    absent = a.source.where(keys_present(keys)).join(_target_keys(a), list(keys), "left_anti")
    return absent.select(*cols(a.columns)).unionByName(null_keyed).distinct()


def rows_to_delete(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-null target keys that do not occur in the source (anti join)."""
    keys = check_keys(keys)
    a = align(source, target, keys)
    skeys = a.source.select(*cols(keys)).where(keys_present(keys)).distinct()
    tkeys = a.target.select(*cols(keys)).where(keys_present(keys)).distinct()
    return tkeys.join(skeys, list(keys), "left_anti")


def rows_to_update(source: DataFrame, target: DataFrame, keys: Sequence[str], compare: str = "exact") -> DataFrame:
    """Keys on both sides whose rows differ, with ``src_`` and ``tgt_`` images side by side.

    Changed keys are found first, from one digest a row, and whole rows read
    for these alone.  ``compare='exact'`` takes two 64-bit hashes,
    ``compare='fingerprint'`` one SHA-256 digest of the row's text form.
    """
    keys = check_keys(keys)
    a = align(source, target, keys)
    if compare == "fingerprint":
        from pairdiff.operators.fingerprints import changed_keys_by_fingerprint

        changed = changed_keys_by_fingerprint(a.source, a.target, keys)
        sides = {name: df.join(changed, list(keys), "left_semi") for name, df in (("source", a.source), ("target", a.target))}
        ch = compare_aligned(replace(a, **sides)).where(F.col("op") == UPDATE)
    elif compare == "exact":
        ch = compare_changes(a).where(F.col("op") == UPDATE)
    else:
        raise ValueError("compare must be 'exact' or 'fingerprint'")
    vals = a.values
    return ch.select(
        *cols(keys),
        *[F.col("src")[v].alias(f"src_{v}") for v in vals],
        *[F.col("tgt")[v].alias(f"tgt_{v}") for v in vals],
    )


def column_changes(changes: DataFrame, keys: Sequence[str], types: dict[str, T.DataType]) -> DataFrame:
    """One row per differing cell of updated keys: key, column, old and new value as text."""
    keys = check_keys(keys)
    values = [c for c in types if c not in keys]
    cells = F.array(
        *[
            F.struct(
                F.lit(v).alias("column_name"),
                text_form(F.col("tgt")[v], types[v]).alias("old_value"),
                text_form(F.col("src")[v], types[v]).alias("new_value"),
                F.array_contains(F.col("changed"), v).alias("_hit"),
            )
            for v in values
        ]
    )
    upd = changes.where(F.col("op") == UPDATE)
    return upd.select(*cols(keys), F.inline(F.filter(cells, lambda x: x["_hit"]))).drop("_hit")


def matched_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct source rows whose key occurs in the target (semi join)."""
    keys = check_keys(keys)
    a = align(source, target, keys)
    return a.source.join(_target_keys(a), list(keys), "left_semi").select(*cols(a.columns)).distinct()


def unchanged_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct source rows equal in every column to some target row (INTERSECT, null-safe)."""
    a = align(source, target)
    return a.source.intersect(a.target)


def new_or_changed_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct source rows equal to no target row (EXCEPT, null-safe): the upsert set."""
    a = align(source, target)
    return a.source.subtract(a.target)


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    cond = reduce(lambda x, y: x & y, [left[c].eqNullSafe(right[c]) for c in cols])
    return left.join(right, cond, how)


def keyless_diff(source: DataFrame, target: DataFrame) -> DataFrame:
    """Whole rows whose number of copies differs between the sides (multiset difference).

    Each side is first reduced to one row per distinct row with its copy
    count (partial aggregation collapses hot copies before the shuffle).
    """
    a = align(source, target)
    names = list(a.columns)
    sc = a.source.groupBy(*cols(names)).agg(F.count(F.lit(1)).alias("src_copies")).alias("s")
    tc = a.target.groupBy(*cols(names)).agg(F.count(F.lit(1)).alias("tgt_copies")).alias("t")
    j = _null_safe_join(sc, tc, names, "full_outer")
    return j.select(
        *[F.coalesce(sc[c], tc[c]).alias(c) for c in names],
        F.coalesce(sc["src_copies"], F.lit(0)).alias("src_copies"),
        F.coalesce(tc["tgt_copies"], F.lit(0)).alias("tgt_copies"),
    ).where(F.col("src_copies") != F.col("tgt_copies"))


def distinct_row_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The key columns and ``_n`` of each distinct row: how often it occurs.

    Rows are told apart by a 128-bit digest, so no text is grouped or shuffled.
    """
    nested = [f.name for f in df.schema.fields if _is_nested(f.dataType)]
    plain = [c for c in df.columns if c not in nested]
    digest = [h.alias(f"_h{i}") for i, h in enumerate(_text_hashes([*cols(plain), *_null_flags(df.columns)]))]
    rows = df.select(*cols(keys), *digest, *[col(c).alias(f"_nested_{c}") for c in nested if c not in keys])
    return rows.groupBy(*cols(rows.columns)).agg(F.count(F.lit(1)).alias("_n"))


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (nulls grouping together) that have a null part or occur on more than one row.

    ``row_count`` counts rows, ``distinct_rows`` distinct whole rows.  Keys are
    counted first, and rows told apart for those that break a rule.  Copies
    are collapsed per (key, row) before the key-level shuffle, so a hot key
    made of repeated rows never lands whole in one task.
    """
    keys = check_keys(keys)
    broken = ~keys_present(keys) | (F.col("row_count") > 1)
    suspects = df.groupBy(*cols(keys)).agg(F.count(F.lit(1)).alias("row_count")).where(broken)
    g = distinct_row_counts(near_keys(df, keys, key_filter(suspects, keys)), keys).groupBy(*cols(keys)).agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return g.where(broken)


def _in_target_schema(
    target: DataFrame, a: Aligned, from_source: DataFrame, conflicted: DataFrame, near: DataFrame, null_keyed: DataFrame
) -> DataFrame:
    """Source rows and the target's rows of conflicting keys, with all of the target's columns.

    A column that only the target has keeps its value where the target has
    the key (the smallest one, should copies of a row differ there) and is
    null in new rows.  ``near`` is a key filter that holds the conflicting keys.
    """
    source_name = {c.lower(): c for c in a.columns}
    named = target.select(*[col(c).alias(source_name.get(c.lower(), c)) for c in target.columns])
    keys, own = list(a.keys), list(a.target_only)
    if own:
        values = named.where(keys_present(keys)).groupBy(*cols(keys)).agg(F.min(F.struct(*cols(own))).alias("_own"))
        from_source = from_source.join(values, keys, "left").select(*cols(a.columns), *[F.col("_own")[c].alias(c) for c in own])
    kept = near_keys(named, keys, near).join(conflicted, keys, "left_semi").distinct().select(*cols(named.columns))
    rows = from_source.unionByName(kept).unionByName(null_keyed, allowMissingColumns=True)
    return rows.select(*[col(source_name.get(c.lower(), c)).alias(c) for c in target.columns])


def apply_changes(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The synchronised target: what the target holds after the changes are applied.

    Every non-conflicting key takes the source's row if the source has it
    and is dropped if only the target has it; conflicting keys keep their
    distinct target rows unchanged.  Source rows with a null key part are
    kept as they are; target rows with a null key part are dropped.  The
    result has the target's columns; those that the source lacks keep their
    values.
    """
    keys = check_keys(keys)
    return apply_classified(source, target, classify_for_apply(source, target, keys), keys)


def classify_for_apply(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key columns, ``op`` (conflicts too) and ``repeats``: whether the source has the key's row several times."""
    a = align(source, target, check_keys(keys))
    both, op = _join_images(a, _row_images(a))
    return both.select(*cols(a.keys), op.alias("op"), F.coalesce(F.col("s_rows") > 1, F.lit(False)).alias("repeats"))


def apply_classified(source: DataFrame, target: DataFrame, classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`apply_changes` with the keys already classified.

    Source rows pass as they are, unless their key conflicts or repeats; only
    rows of such keys are shuffled and compared with each other.
    """
    a = align(source, target, check_keys(keys))
    names = list(a.keys)
    conflicted = classified.where(F.col("op") == CONFLICT).select(*cols(names))
    repeated = classified.where((F.col("op") != CONFLICT) & F.col("repeats")).select(*cols(names))
    special = classified.where((F.col("op") == CONFLICT) | F.col("repeats")).select(*cols(names))
    near = key_filter(special, names)
    present = a.source.where(keys_present(names))
    plain = near_keys(present, names, near, "left_anti")
    unsure = near_keys(present, names, near)
    once = unsure.join(special, names, "left_anti").select(*cols(a.columns))
    copies = unsure.join(repeated, names, "left_semi").select(*cols(a.columns)).distinct()
    rows = plain.unionByName(once).unionByName(copies)
    null_keyed = a.source.where(~keys_present(names)).distinct()
    return _in_target_schema(target, a, rows, conflicted, near, null_keyed)


def upsert(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge source rows into the target without deleting anything.

    Keys in the source take the source row (insert or update); keys only in
    the target keep their row; conflicting keys keep their distinct target
    rows.  Rows with a null key part are kept from both sides.  One row per
    resulting distinct row, with the target's columns; those that the source
    lacks keep their values.
    """
    keys = check_keys(keys)
    a = align(source, target, keys)
    ch = compare_aligned(a)
    from_source = ch.where(F.col("op").isin(INSERT, UPDATE, IDENTICAL)).select("src.*")
    from_target = ch.where(F.col("op") == DELETE).select("tgt.*")
    conflicted = conflict_keys(source, target, keys)
    source_name = {c.lower(): c for c in a.columns}
    named = target.select(*[col(c).alias(source_name.get(c.lower(), c)) for c in target.columns])
    null_keyed = (
        a.source.where(~keys_present(a.keys))
        .unionByName(named.where(~keys_present(a.keys)), allowMissingColumns=True)
        .distinct()
    )
    near = key_filter(conflicted, a.keys)
    return _in_target_schema(target, a, from_source.unionByName(from_target), conflicted, near, null_keyed)


def _op_counts() -> list[Column]:
    return [
        F.count_if(F.col("op") == IDENTICAL).alias("identical"),
        F.count_if(F.col("op") == UPDATE).alias("updated"),
        F.count_if(F.col("op") == INSERT).alias("inserted"),
        F.count_if(F.col("op") == DELETE).alias("deleted"),
        F.count_if(F.col("op") == CONFLICT).alias("conflicted"),
    ]


def diff_counts(changes: DataFrame, group_by: Sequence[Column | str] = ()) -> DataFrame:
    """Identical, updated, inserted, deleted and conflicted key counts (one aggregate pass)."""
    if group_by:
        return changes.groupBy(*group_by).agg(*_op_counts())
    return changes.agg(*_op_counts())


def diff_report(changes: DataFrame, **by: Column) -> DataFrame:
    """The counts of ``diff_counts`` for each combination of the named columns, each alone, and in total.

    All of them come from one pass.  ``grouped_by`` names the columns that a
    row is about, joined by commas (empty for the total), which tells a group
    whose value is null from a subtotal.
    """
    named = changes.select("op", *[c.alias(n) for n, c in by.items()])
    about = F.concat_ws(",", *[F.when(F.grouping(n) == 0, F.lit(n)) for n in by])
    return named.cube(*by).agg(about.alias("grouped_by"), *_op_counts())
