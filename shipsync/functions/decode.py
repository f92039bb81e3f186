"""Code-to-label decoding as CASE expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipsync.functions.text import ColumnOrName, col, fold


def decode_values(c: ColumnOrName, mapping: Iterable[tuple[str, str]], fold_text: bool = True) -> Column:
    """Simple CASE with no ELSE: unlisted codes (and NULL) give NULL."""
    key = fold(c) if fold_text else col(c)
    expr = None
    for code, label in mapping:
        probe = code.lower().rstrip(" ") if fold_text else code
        expr = F.when(key == probe, F.lit(label)) if expr is None else expr.when(key == probe, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def decode_with_default(
    c: ColumnOrName, mapping: Iterable[tuple[str, str]], default: str, fold_text: bool = True
) -> Column:
    """Simple CASE with ELSE: unlisted codes and NULL give the default."""
    return F.coalesce(decode_values(c, mapping, fold_text), F.lit(default))


def source_system_code(c: ColumnOrName, cfg) -> Column:
    """Customer/job source label to the CRM's one-character source code."""
    return decode_with_default(c, cfg.source_system_codes, cfg.default_source_code, cfg.fold_text)


def agent_type_label(c: ColumnOrName, cfg) -> Column:
    return decode_values(c, cfg.agent_type_labels, cfg.fold_text)


def flag_label(c: ColumnOrName, off_label: str, on_label: str) -> Column:
    """0 gives off_label; 1, any other value and NULL give on_label."""
    return F.when(col(c) == 0, F.lit(off_label)).otherwise(F.lit(on_label))
