"""Tail probabilities of the t, F, chi-square and normal distributions as column expressions.

Spark SQL has no incomplete beta or gamma function, but Spark ships Apache Commons Math;
``try_reflect`` reaches its special functions on the executors, inside the JVM, and yields
NULL instead of failing on NULL input. Keeping the calls in this one module confines the
dependency on that bundled library.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"


def _d(c: Column) -> Column:
    return c.cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I(x; a, b)."""
    call = F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), _d(x), _d(a), _d(b))
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call.try_cast("double"))


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Q(a, x), the regularised upper incomplete gamma function."""
    call = F.try_reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), _d(a), _d(x))
    return F.when(x.isNotNull() & a.isNotNull(), call.try_cast("double"))


def erfc(x: Column) -> Column:
    call = F.try_reflect(F.lit(_ERF), F.lit("erfc"), _d(x))
    return F.when(x.isNotNull(), call.try_cast("double"))


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """P(|T| >= |t|) for Student's t on ``dof`` degrees of freedom."""
    t, dof = _d(t), _d(dof)
    valid = (dof > 0) & ~F.isnan(t)
    return F.when(valid, regularized_beta(dof / (dof + t * t), dof / 2, F.lit(0.5)))


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    f, d1, d2 = _d(f), _d(d1), _d(d2)
    valid = (d1 > 0) & (d2 > 0) & (f >= 0) & ~F.isnan(f)
    return F.when(valid, regularized_beta(d2 / (d2 + d1 * f), d2 / 2, d1 / 2))


def chi2_upper_p(x: Column, dof: Column) -> Column:
    """P(X >= x) for chi-square with ``dof`` degrees of freedom."""
    x, dof = _d(x), _d(dof)
    return F.when((dof > 0) & (x >= 0) & ~F.isnan(x), regularized_gamma_q(dof / 2, x / 2))


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    z = _d(z)
    return F.when(~F.isnan(z), erfc(F.abs(z) / F.lit(2 ** 0.5)))
