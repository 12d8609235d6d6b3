"""Column vocabulary and pure column expressions.

Everything here builds a ``Column``; nothing triggers a job.  The
expressions are built-in Spark functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eleven physicochemical measurements, in model feature order, as
# named in the lab table.
FEATURES = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
]

# The same measurements as they are written in upload file headers, in the
# canonical column order; the label column "quality" follows them.
HEADER_NAMES = [
    "fixed acidity", "volatile acidity", "citric acid", "residual sugar", "chlorides",
    "free sulfur dioxide", "total sulfur dioxide", "density", "pH", "sulphates", "alcohol",
]

LABEL = "quality"
KEY = "sample_id"

# Microseconds since the epoch of 2000-01-01 00:00:00 UTC.  Lab rows measured
# earlier carry a placeholder time.
_Y2000_MICROS = 946_684_800_000_000
_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def clean_name(name: Column) -> Column:
    """A header name with every double quote removed."""
    return F.translate(name, '"', "")


def header_to_column(name: Column) -> Column:
    """Map a raw header name to a lab-table column name: quotes removed,
    lower-cased, spaces turned into underscores ('pH' -> 'ph')."""
    return F.translate(F.lower(clean_name(name)), " ", "_")


def unit_hash(prefix: str, key: Column) -> Column:
    """A reproducible uniform number in [0, 1) for a key.

    The first eight hex digits of md5(prefix || key) read as an unsigned
    32-bit integer, divided by 2^32.  It depends only on the key, never on
    partitioning or row order, so splits and samples are stable across runs
    and cluster sizes.
    """
    hex8 = F.substring(F.md5(F.concat(F.lit(prefix), key.cast("string"))), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint") / F.lit(4294967296.0)


def poisson_cdf(mean: float, tail: float = 1e-15) -> list[float]:
    """P(X <= k) for k = 0, 1, ... of a Poisson(mean) variable, up to the
    first k past the mean whose probability is below ``tail`` (the
    remaining tail is then negligible; the running sum itself may stay a
    rounding error short of 1 for large means)."""
    if not mean > 0:
        raise ValueError(f"Poisson mean must be positive, got {mean}")
    cdf: list[float] = []
    total, k = 0.0, 0
    while True:
        term = math.exp(-mean + k * math.log(mean) - math.lgamma(k + 1))
        total += term
        cdf.append(min(total, 1.0))
        if k > mean and (term < tail or 1.0 - total < tail):
            return cdf
        k += 1


def poisson_copies(u: Column, mean: float) -> Column:
    """Inverse-CDF draw: the smallest k >= 0 with u < P(X <= k), i.e. the
    number of CDF values at or below u.  Short CDFs become a CASE chain
    (code-generated); long ones a count over a literal array."""
    cdf = poisson_cdf(mean)
    if len(cdf) > 64:
        values = F.array(*[F.lit(c) for c in cdf])
        return F.size(F.filter(values, lambda c: c <= u))
    expr = F.when(u < F.lit(cdf[0]), F.lit(0))
    for k, bound in enumerate(cdf[1:], start=1):
        expr = expr.when(u < F.lit(bound), F.lit(k))
    return expr.otherwise(F.lit(len(cdf)))


def feature_valid(name: str) -> Column:
    """A measurement a model can take: neither null nor NaN."""
    return F.col(name).isNotNull() & ~F.isnan(F.col(name))


def all_features_valid(features: list[str] = FEATURES) -> Column:
    cond = feature_valid(features[0])
    for name in features[1:]:
        cond = cond & feature_valid(name)
    return cond


def bad_feature_names(features: list[str] = FEATURES) -> Column:
    """The names of null or NaN measurements, in feature order."""
    flagged = [F.when(~feature_valid(n), F.lit(n)) for n in features]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def norm_color(col: Column) -> Column:
    """Wine colour trimmed of spaces and lower-cased."""
    return F.lower(F.trim(col))


def norm_lab(col: Column) -> Column:
    """Lab code trimmed of spaces and upper-cased."""
    return F.upper(F.trim(col))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def before_epoch_2000(ts: Column) -> Column:
    """True for placeholder times before 2000-01-01 UTC."""
    return F.unix_micros(ts) < F.lit(_Y2000_MICROS)


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_HOUR_MICROS))
