"""Naming helpers for generated feature columns."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence

MAX_LEVEL_NAME_LENGTH = 60


def feature_name(*parts: str) -> str:
    """Join the non-empty parts with underscores."""
    return "_".join(part for part in parts if part)


def level_name(level: str) -> str:
    """Sanitise a category value for use in a column name: ``Shop: promo`` gives ``shop_promo``."""
    return re.sub(r"[^a-z0-9_]", "_", level.lower().replace(":", ""))[
        :MAX_LEVEL_NAME_LENGTH
    ]


def build_indicator_names(column: str, levels: Sequence[str]) -> list[str]:
    """Return one indicator column name per level. Colliding names get their index as a suffix."""
    names = [feature_name(column, level_name(level) or "blank") for level in levels]
    while len(set(names)) < len(names):
        counts = Counter(names)
        names = [
            name if counts[name] == 1 else f"{name}_{i}" for i, name in enumerate(names)
        ]
    return names


def build_product_name(factors: Iterable[str]) -> str:
    """Return the name for a product of columns: ``a, a, b`` gives ``a_pow2_b``."""
    powers = Counter(factors).items()
    return feature_name(
        *(name if power == 1 else f"{name}_pow{power}" for name, power in powers)
    )


def require_unique_names(names: Iterable[str]) -> None:
    """Raise ``ValueError`` if there are duplicate column names."""
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"column names would repeat: {', '.join(duplicates)}")
