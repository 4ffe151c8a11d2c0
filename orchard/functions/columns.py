"""Column expressions over nested and text columns.

All of these run JVM-side inside whole-stage code generation; none is a
Python UDF. Every function returns a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VOTE_PAIR = r"^\[(\d+)\s*,\s*(\d+)\]$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def vote_pair(col: Column | str) -> tuple[Column, Column]:
    """``'[h, t]'`` (spaces around the comma optional) as two integers.

    Anything else, NULL included, gives NULL for both.
    """
    c = _c(col)
    ok = c.rlike(VOTE_PAIR)
    h = F.when(ok, F.regexp_extract(c, VOTE_PAIR, 1).try_cast("int"))
    t = F.when(ok, F.regexp_extract(c, VOTE_PAIR, 2).try_cast("int"))
    return h, t


def year_after_comma(col: Column | str) -> Column:
    """The integer after ``', '`` in a date such as ``'07 3, 2012'``; else NULL."""
    return F.split_part(_c(col), F.lit(", "), F.lit(2)).try_cast("int")


def top_category(col: Column | str) -> Column:
    """First element of the first category path; NULL when absent, empty or ''."""
    return F.nullif(F.get(F.get(_c(col), 0), 0), F.lit(""))


def list_under(col: Column | str, key: str) -> Column:
    """The list stored under ``key`` of a map column; NULL when the map or key is absent."""
    return F.try_element_at(_c(col), F.lit(key))


def text_or_placeholder(col: Column | str, token: str = "unknown") -> Column:
    """NULL and the empty string become ``token``; other text is unchanged."""
    return F.coalesce(F.nullif(_c(col), F.lit("")), F.lit(token))


def is_missing(col: Column | str, dtype: str) -> Column:
    """NULL, or NaN for floating columns."""
    c = _c(col)
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def keyed_uniform(seed: int | str, key: Column | str) -> Column:
    """A uniform draw in [0, 1) that depends only on (seed, key).

    The first 13 hex digits of ``md5(seed || ':' || key)`` over 2^52. It does
    not depend on partitioning or row order, so reruns and retried tasks draw
    the same values.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _c(key).cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(2.0**52)


def keyed_hash_order(seed: int | str, key: Column | str) -> Column:
    """A 64-bit pseudo-random sort key that depends only on (seed, key)."""
    return F.xxhash64(F.lit(str(seed)), _c(key).cast("string"))


# Coefficients of Wichura's algorithm AS 241 (PPND16) for the standard normal
# quantile, Applied Statistics 37 (1988) 477-484: numerator a, denominator b
# for the central region; c, d for the tails up to r = 5; e, f beyond.
_AS241_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
            1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
            3.3430575583588128105e4, 2.5090809287301226727e3]
_AS241_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
            2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
            5.2264952788528545610e3]
_AS241_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
            3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
            2.27238449892691845833e-2, 7.74545014278341407640e-4]
_AS241_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
            1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
            1.05075007164441684324e-9]
_AS241_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
            2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
            2.71155556874348757815e-5, 2.01033439929228813265e-7]
_AS241_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
            7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
            2.04426310338993978564e-15]


def _poly(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for a in reversed(coefs[:-1]):
        acc = acc * x + F.lit(a)
    return acc


def normal_quantile(p: Column | str) -> Column:
    """Standard normal quantile of probability ``p`` in (0, 1), as a native expression."""
    p = _c(p).cast("double")
    q = p - F.lit(0.5)
    r_mid = F.lit(0.180625) - q * q
    central = q * _poly(_AS241_A, r_mid) / _poly(_AS241_B, r_mid)
    r = F.sqrt(-F.log(F.when(q < 0, p).otherwise(F.lit(1.0) - p)))
    near = r - F.lit(1.6)
    far = r - F.lit(5.0)
    tail = F.when(r <= 5.0, _poly(_AS241_C, near) / _poly(_AS241_D, near)).otherwise(
        _poly(_AS241_E, far) / _poly(_AS241_F, far)
    )
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(F.abs(q) <= 0.425, central).otherwise(tail)
    )


# Tail probabilities come from the special functions bundled with Spark
# (Apache Commons Math). ``reflect`` returns text and fails on NULL input, so
# each call is guarded; they are meant for result rows, not inside aggregates.
_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def _guarded(cond: Column, call: Column) -> Column:
    return F.when(cond, call.cast("double"))


def normal_two_sided_p(z: Column | str) -> Column:
    """Two-sided standard normal p-value, erfc(|z| / sqrt(2))."""
    z = _c(z).cast("double")
    ok = z.isNotNull() & ~F.isnan(z)
    arg = F.when(ok, F.abs(z) / F.lit(2.0 ** 0.5)).otherwise(F.lit(0.0))
    return _guarded(ok, F.reflect(F.lit(_ERF), F.lit("erfc"), arg))


def chi_square_sf(x: Column | str, dof: Column | str) -> Column:
    """Upper-tail chi-square probability, Q(dof / 2, x / 2)."""
    x, dof = _c(x).cast("double"), _c(dof).cast("double")
    ok = x.isNotNull() & dof.isNotNull() & (dof > 0) & (x >= 0)
    a = F.when(ok, dof / 2).otherwise(F.lit(1.0))
    b = F.when(ok, x / 2).otherwise(F.lit(0.0))
    return _guarded(ok, F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), a, b))


def f_sf(f: Column | str, d1: Column | str, d2: Column | str) -> Column:
    """Upper-tail F probability, I(d2 / (d2 + d1 f); d2 / 2, d1 / 2)."""
    f, d1, d2 = _c(f).cast("double"), _c(d1).cast("double"), _c(d2).cast("double")
    ok = f.isNotNull() & ~F.isnan(f) & (d1 > 0) & (d2 > 0) & (f >= 0)
    x = F.when(ok, d2 / (d2 + d1 * f)).otherwise(F.lit(0.5))
    a = F.when(ok, d2 / 2).otherwise(F.lit(1.0))
    b = F.when(ok, d1 / 2).otherwise(F.lit(1.0))
    return _guarded(ok, F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, a, b))


def t_two_sided_p(t: Column | str, df: Column | str) -> Column:
    """Two-sided Student t p-value, I(df / (df + t^2); df / 2, 1 / 2)."""
    t, df = _c(t).cast("double"), _c(df).cast("double")
    ok = t.isNotNull() & ~F.isnan(t) & (df > 0)
    x = F.when(ok, df / (df + t * t)).otherwise(F.lit(0.5))
    a = F.when(ok, df / 2).otherwise(F.lit(1.0))
    return _guarded(ok, F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, a, F.lit(0.5)))
