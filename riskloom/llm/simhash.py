"""64-bit SimHash fingerprints and multi-index Hamming search, as Spark SQL expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64


def bit_vote_exprs(shingle: str, weight: str) -> list[str]:
    """Return one SQL expression per bit for a shingle's vote: +weight if set, else -weight."""
    return [
        f"{weight} * (2 * getbit({shingle}, {bit}) - 1)"
        for bit in range(FINGERPRINT_BITS)
    ]


def fingerprint(vote_sums: str, minus: str | None = None) -> Column:
    """Set each bit whose vote sum is positive after subtracting the cumulative sums ``minus``."""

    def bit_expr(bit: int) -> str:
        threshold = f"get({minus}, {bit})" if minus else "0"
        return f"if(get({vote_sums}, {bit}) > {threshold}, shiftleft(1L, {bit}), 0L)"

    return F.expr(" | ".join(map(bit_expr, range(FINGERPRINT_BITS))))


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within Hamming distance ``radius`` differ by at most ``radius // blocks`` bits
    in at least one block. The index stores every such variant of each block, so an equi-join finds
    every matching pair.
    """

    radius: int = 19
    blocks: int = 5

    def __post_init__(self) -> None:
        if self.radius < 0 or not 4 <= self.blocks <= FINGERPRINT_BITS:
            raise ValueError(
                f"radius must not be negative, and blocks between 4 and {FINGERPRINT_BITS}"
            )

    def entries(self, df: DataFrame, fingerprint_col: str) -> DataFrame:
        """Explode each row into one index entry per ``probe`` join key of its fingerprint."""
        within_block_radius = (
            f"flips -> bit_count(flips) <= {self.radius // self.blocks}"
        )
        flip_masks = F.expr(f"filter(sequence(0L, mask), {within_block_radius})")
        blocks_df = df.select("*", self._blocks_of(fingerprint_col))
        blocks_df = blocks_df.select("*", F.explode(flip_masks).alias("flips"))
        return blocks_df.select(*df.columns, F.expr("probe ^ flips AS probe"))

    def search(
        self,
        queries_df: DataFrame,
        query_col: str,
        index_df: DataFrame,
        index_col: str,
        join_keys: list[str],
    ) -> DataFrame:
        """Return each (query, indexed row) pair within ``radius`` and equal on ``join_keys``, once."""
        pairs_df = queries_df.select("*", self._blocks_of(query_col)).join(
            index_df, [*join_keys, "probe"]
        )
        xor_expr = f"({query_col} ^ {index_col})"
        first_matching_block = " ".join(
            f"WHEN bit_count(shiftright({xor_expr}, {offset}) & {mask}) "
            f"<= {self.radius // self.blocks} THEN {offset}"
            for offset, mask in self._layout()
        )
        pairs_df = pairs_df.withColumn("distance", F.expr(f"bit_count{xor_expr}"))
        pairs_df = pairs_df.filter(
            f"distance <= {self.radius} AND low = CASE {first_matching_block} END"
        )
        return pairs_df.drop("probe", "low", "mask")

    def _layout(self) -> list[tuple[int, int]]:
        offsets = [
            FINGERPRINT_BITS * block // self.blocks for block in range(self.blocks + 1)
        ]
        return [
            (start, (1 << end - start) - 1) for start, end in zip(offsets, offsets[1:])
        ]

    def _blocks_of(self, fingerprint_col: str) -> Column:
        block_structs = (
            f"struct({offset} AS low, {mask}L AS mask, "
            f"shiftright({fingerprint_col}, {offset}) & {mask} | {offset << 16} AS probe)"
            for offset, mask in self._layout()
        )
        return F.expr(f"inline(array({', '.join(block_structs)}))")
