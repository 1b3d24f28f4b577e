"""SAM flag bits and predicates on the ``flag`` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIRED = 0x1
PROPER_PAIR = 0x2
UNMAPPED = 0x4
MATE_UNMAPPED = 0x8
REVERSE = 0x10
MATE_REVERSE = 0x20
FIRST = 0x40
SECOND = 0x80
SECONDARY = 0x100
QC_FAIL = 0x200
DUPLICATE = 0x400
SUPPLEMENTARY = 0x800


def has(bits: int, flag: str | Column = "flag") -> Column:
    """True when any of ``bits`` is set."""
    col = F.col(flag) if isinstance(flag, str) else flag
    return (col.bitwiseAND(F.lit(bits)) != 0)


def lacks(bits: int, flag: str | Column = "flag") -> Column:
    """True when none of ``bits`` is set."""
    col = F.col(flag) if isinstance(flag, str) else flag
    return (col.bitwiseAND(F.lit(bits)) == 0)


def primary(flag: str | Column = "flag") -> Column:
    return lacks(SECONDARY | SUPPLEMENTARY, flag)


def primary_mapped(flag: str | Column = "flag") -> Column:
    return lacks(UNMAPPED | SECONDARY | SUPPLEMENTARY, flag)


def set_bit(flag: Column, bit: int, on: Column) -> Column:
    """``flag`` with ``bit`` set where ``on`` holds and cleared elsewhere."""
    cleared = flag.bitwiseAND(F.lit(~bit & 0xFFFFFFFF).cast("long")).cast("int")
    return F.when(on, cleared.bitwiseOR(F.lit(bit))).otherwise(cleared)
