"""Canonical production-line names.

Operators type line names by hand (``hpc-uncooled``, ``Nacs_dc``, `` 2``).
``with_canonical_line`` upper-cases the cleaned text, turns ``. - / _`` into
spaces, collapses white space and then applies ordered alias rules; the first
matching rule wins. Two variants exist: the control-chart job knows the
``GM C121`` alias; the accounting report does not, and it also treats
``nan``/``none`` in any letter case as empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crimpstat.functions.text import WHITESPACE_CHARS, clean

SPC = "spc"
REPORT = "report"


def normalised_line_text(raw) -> Column:
    """Upper-cased clean text with separators as single spaces, or null."""
    gaps = ".-/_" + WHITESPACE_CHARS
    t = F.trim(F.translate(F.upper(clean(raw)), gaps, " " * len(gaps)))
    return F.nullif(F.when(t.contains("  "), F.regexp_replace(t, " +", " ")).otherwise(t), F.lit(""))


def _rules(t: Column, variant: str):
    squeezed = F.replace(t, F.lit(" "), F.lit(""))
    has = t.contains
    rules = [
        (has("NACS") & has("DC"), "NACS DC"),
        (t.isin("NAC", "NACS"), "NACS"),
        (squeezed.contains("UNIINLET") | (t == "INLET"), "INLET"),
        (squeezed.contains("CCSD"), "CCS D"),
        (has("HPC") & has("UNCOOL"), "HPC UNCOOLED"),
        (has("HPC") & has("1"), "HPC 1.0"),
        (has("HPC") & has("2"), "HPC 2.0"),
    ]
    if variant == SPC:
        rules.append((has("GM") & has("C121"), "GM C121"))
    rules += [
        (has("PREASSY") & has("GEN 3"), "PREASSY GEN 3"),
        (has("PREASSY") & (has("GEN 2") | has("GEN2")), "PREASSY GEN 2"),
    ]
    return rules


def with_canonical_line(df, raw: str, out: str, variant: str = SPC):
    """Add ``out`` = canonical line of column ``raw``.

    The normalised text is computed once as its own column and the rule chain
    refers to it, which keeps the generated code small.
    """
    tmp = f"__norm_{out}"
    staged = df.withColumn(tmp, normalised_line_text(raw))
    if variant == REPORT:
        staged = staged.withColumn(f"{tmp}_blank", F.lower(clean(raw)).isin("nan", "none"))
    rules = _rules(F.col(tmp), variant)
    expr = None
    for cond, value in rules:
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    expr = expr.otherwise(F.col(tmp))
    if variant == REPORT:
        expr = F.when(F.coalesce(F.col(f"{tmp}_blank"), F.lit(False)),
                      F.lit(None).cast("string")).otherwise(expr)
    return staged.withColumn(out, expr).drop(tmp, f"{tmp}_blank")
