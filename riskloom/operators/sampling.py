"""Stratified splits, samples and folds with exact sizes, and class weights.

Each class is ordered by a seeded hash of the row's key and divided into contiguous splits. Only the
boundary hashes are computed, in a few passes over the key and the label. Rows are then assigned by
comparing hashes, so the table itself is never sorted or shuffled and task retries are
deterministic. The key must be a unique integer, which guarantees that hashes do not collide.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom.functions.sql import literal, quote
from riskloom.operators.columns import with_expressions
from riskloom.sources.tables import collect_bounded

MAX_CLASSES = 64
# Each counting pass subdivides the buckets that contain a split boundary by this many more leading
# hash bits, until they are small enough to sort in a single task.
BITS_PER_PASS = 8
SORTED_ROWS = 2_000_000

ClassCounts = Mapping[object, int]


class _BucketPosition(NamedTuple):
    """A row's 1-based ``rank`` among the ``size`` rows in one hash bucket of a class."""

    label: object
    bucket: int
    rank: int
    size: int


def count_classes(df: DataFrame, label: str) -> dict[object, int]:
    """Return the row count of each class, sorted by class."""
    rows = collect_bounded(
        df.groupBy(label).count(), MAX_CLASSES, f"classes in {label}"
    )
    return _sort_by_class(dict(rows))


def get_majority_class(counts: ClassCounts) -> object:
    """Return the most frequent class, breaking ties by the smallest label."""
    return max(_sort_by_class(counts), key=counts.get, default=None)


def allocate_quotas(counts: ClassCounts, fraction: float) -> dict[object, int]:
    """Allocate ``floor(fraction * total)`` rows across classes by the largest-remainder method."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    total = sum(counts.values())
    target_size = int(Fraction(str(fraction)) * total)
    shares = {
        label: divmod(target_size * count, max(total, 1))
        for label, count in counts.items()
    }
    unallocated = target_size - sum(quota for quota, _ in shares.values())
    rounded_up = sorted(shares, key=lambda label: -shares[label][1])[:unallocated]
    return {
        label: quota + (label in rounded_up) for label, (quota, _) in shares.items()
    }


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    seed: int,
    train_fraction: float = 0.8,
    sample_fraction: float = 0.25,
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``) and ``in_sample``, which flags a training subsample."""

    def get_split_sizes(counts: ClassCounts) -> dict[object, list[int]]:
        train = allocate_quotas(counts, train_fraction)
        sample = allocate_quotas(train, sample_fraction)
        return {
            c: [sample[c], train[c] - sample[c], counts[c] - train[c]] for c in counts
        }

    split_index = _assign_split_index(
        df, label, _seeded_hash_expr(key, seed, "split"), get_split_sizes
    )
    return df.withColumns(
        {
            "split": F.when(split_index < 2, "train").otherwise("test"),
            "in_sample": split_index == 0,
        }
    )


def stratified_folds(
    df: DataFrame, key: str, label: str, seed: int, folds: int = 3
) -> DataFrame:
    """Add a ``fold`` column computed by ``assign_fold``."""
    return df.withColumn("fold", assign_fold(df, key, label, seed, folds))


def assign_fold(
    df: DataFrame, key: str, label: str, seed: int, folds: int = 3
) -> Column:
    """Return each row's 0-based fold. Fold sizes differ by at most one, overall and per class.

    Assignments for different fold counts are independent of each other and of the train/test split.
    """
    if folds < 2:
        raise ValueError("at least two folds are needed")

    def get_fold_sizes(counts: ClassCounts) -> dict[object, list[int]]:
        # Allocate rows round-robin, with each class continuing where the previous one stopped.
        offsets = accumulate(counts.values(), initial=0)
        return {
            c: [
                len(range((fold - offset) % folds, counts[c], folds))
                for fold in range(folds)
            ]
            for c, offset in zip(counts, offsets)
        }

    return _assign_split_index(
        df, label, _seeded_hash_expr(key, seed, f"{folds} folds"), get_fold_sizes
    )


def with_class_weights(df: DataFrame, label: str, counts: ClassCounts) -> DataFrame:
    """Add two weight columns that each give both classes of a 0/1 label the same total weight.

    ``balanced_weight`` averages 1 over all rows, while ``ratio_weight`` is 1 for class 0.
    """
    total = sum(counts.values())
    balanced_weights = {c: total / (len(counts) * count) for c, count in counts.items()}
    ratio_weights = {c: counts.get(0, 0) / count for c, count in counts.items()}
    return with_expressions(
        df,
        {
            name: f"double({_case_by_class(label, {c: literal(w) for c, w in weights.items()})})"
            for name, weights in (
                ("balanced_weight", balanced_weights),
                ("ratio_weight", ratio_weights),
            )
        },
    )


def _seeded_hash_expr(key: str, seed: int, salt: str) -> str:
    return f"xxhash64({literal(f'{salt} {seed}')}, bigint({quote(key)}))"


def _assign_split_index(
    df: DataFrame,
    label: str,
    draw: str,
    get_split_sizes: Callable[[ClassCounts], Mapping[object, list[int]]],
) -> Column:
    """Return each row's split index, given the hash expression ``draw`` and per-class split sizes."""
    hashed_df = df.selectExpr(f"{quote(label)} AS label", f"{draw} AS draw")
    buckets = _count_bucket_rows(hashed_df, 64 - BITS_PER_PASS, MAX_CLASSES)
    counts = Counter()
    for bucket in buckets:
        counts[bucket.label] += bucket.size
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes in {label}")

    split_sizes = get_split_sizes(_sort_by_class(counts))
    ranks = {c: list(accumulate(sizes[:-1])) for c, sizes in split_sizes.items()}
    boundaries = [(c, rank) for c in ranks for rank in ranks[c] if rank]
    positions = [
        _locate_rank(rank, [b for b in buckets if b.label == c])
        for c, rank in boundaries
    ]
    hashes = dict(
        zip(
            boundaries,
            (
                _get_hashes_at(hashed_df, positions, 64 - BITS_PER_PASS)
                if boundaries
                else []
            ),
        )
    )
    index_exprs = {
        c: " + ".join(
            f"int({draw} > {hashes[c, rank]}L)" if rank else "1" for rank in ranks[c]
        )
        for c in ranks
    }
    return F.expr(f"int({_case_by_class(label, index_exprs)})")


def _count_bucket_rows(hashed_df: DataFrame, shift: int, max_ranges: int) -> list[Row]:
    """Count rows per class and bucket, in hash order, for at most ``max_ranges`` hash ranges."""
    bucket = F.shiftright("draw", shift).alias("bucket")
    sizes_df = hashed_df.groupBy("label", bucket).agg(F.count("*").alias("size"))
    rows = collect_bounded(
        sizes_df, max_ranges << BITS_PER_PASS, "buckets: are there too many classes?"
    )
    return sorted(rows, key=lambda row: row.bucket)


def _locate_rank(rank: int, buckets: Sequence[Row]) -> _BucketPosition:
    """Convert a 1-based rank across consecutive buckets to a position within one bucket."""
    offsets = list(accumulate((bucket.size for bucket in buckets), initial=0))
    i = bisect_left(offsets, rank) - 1
    return _BucketPosition(
        buckets[i].label, buckets[i].bucket, rank - offsets[i], buckets[i].size
    )


def _get_hashes_at(
    hashed_df: DataFrame, positions: Sequence[_BucketPosition], shift: int
) -> list[int]:
    """Return the hash at each position, where a bucket ID is a hash right-shifted by ``shift``."""
    bucket_filters = [
        f"label <=> {literal(pos.label)} AND shiftright(draw, {shift}) = {pos.bucket}"
        for pos in positions
    ]
    candidates_df = hashed_df.filter(" OR ".join(bucket_filters))
    if shift and max(pos.size for pos in positions) > SORTED_ROWS:
        sub_buckets = defaultdict(list)
        for sub_bucket in _count_bucket_rows(
            candidates_df, shift - BITS_PER_PASS, len(positions)
        ):
            sub_buckets[sub_bucket.label, sub_bucket.bucket >> BITS_PER_PASS].append(
                sub_bucket
            )
        refined_positions = [
            _locate_rank(pos.rank, sub_buckets[pos.label, pos.bucket])
            for pos in positions
        ]
        return _get_hashes_at(hashed_df, refined_positions, shift - BITS_PER_PASS)

    window = Window.partitionBy("label", F.shiftright("draw", shift)).orderBy("draw")
    rank_filter = " OR ".join(
        f"{cond} AND rank = {pos.rank}" for cond, pos in zip(bucket_filters, positions)
    )
    rows = (
        candidates_df.withColumn("rank", F.row_number().over(window))
        .filter(rank_filter)
        .collect()
    )
    hashes = {(row.label, row.draw >> shift, row.rank): row.draw for row in rows}
    return [hashes[pos.label, pos.bucket, pos.rank] for pos in positions]


def _case_by_class(label: str, class_exprs: Mapping[object, str]) -> str:
    cases = [
        f"WHEN {quote(label)} <=> {literal(c)} THEN {sql}"
        for c, sql in class_exprs.items()
    ]
    return f"CASE {' '.join(cases)} END" if cases else "NULL"


def _sort_by_class(by_class: Mapping) -> dict:
    return {c: by_class[c] for c in sorted(by_class, key=lambda c: (c is None, c))}
