"""Column expressions for photometric features.

The survey spells a missing value four ways: SQL NULL, NaN, an infinity and a
sentinel at or below -100 (the survey writes -9999).  Every feature expression
first maps all four to NULL, so the rest of a plan only has to handle NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BANDS = ("u", "g", "r", "i", "z")

# The 11 raw fields a scoring request may carry, in request order.
RAW_FIELDS = ("dered_u", "dered_g", "dered_r", "dered_i", "dered_z",
              "expRad_r", "deVRad_r", "petroRad_r", "petroR50_r", "petroR90_r", "fracDeV_r")

# The five size columns that enter the features through log1p.
RADII = ("expRad_r", "deVRad_r", "petroRad_r", "petroR50_r", "petroR90_r")

# The 16 model features, in the order the models were trained on.
FEATURES = ("dered_u", "dered_g", "dered_r", "dered_i", "dered_z",
            "g_r", "u_g", "r_i", "i_z",
            "log_expRad_r", "log_deVRad_r", "log_petroRad_r", "log_petroR50_r", "log_petroR90_r",
            "fracDeV_r", "conc_r")

# Adjacent-band colours: name -> (first band, second band).
COLOURS = {"u_g": ("u", "g"), "g_r": ("g", "r"), "r_i": ("r", "i"), "i_z": ("i", "z")}

SENTINEL_LIMIT = -100.0
COLOUR_CLIP = (-1.0, 4.0)

_INF = float("inf")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, limit: float = SENTINEL_LIMIT) -> Column:
    """True for NULL, NaN, +-inf or a value at or below ``limit``."""
    c = col_of(c)
    return (c.isNull() | F.isnan(c) | (c == F.lit(_INF)) | (c == F.lit(-_INF))
            | (c <= F.lit(limit)))


def is_bad(c) -> Column:
    """True for NULL, NaN or +-inf (no sentinel test)."""
    c = col_of(c)
    return c.isNull() | F.isnan(c) | (c == F.lit(_INF)) | (c == F.lit(-_INF))


def present(c, limit: float = SENTINEL_LIMIT) -> Column:
    """The value, or NULL when it is missing in any of the four spellings."""
    c = col_of(c)
    return F.when(~is_missing(c, limit), c)


def finite(c) -> Column:
    """The value, or NULL when it is NULL, NaN or infinite."""
    c = col_of(c)
    return F.when(~is_bad(c), c)


def clip(c, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]``; NULL stays NULL (``greatest``/``least`` would not)."""
    c = col_of(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def colour(first: Column, second: Column, clip_to=COLOUR_CLIP) -> Column:
    """Difference of two already-cleaned magnitudes, optionally clipped."""
    d = first - second
    return clip(d, *clip_to) if clip_to else d


def log_size(radius: Column, mode: str = "serve") -> Column:
    """``ln(1 + radius)`` of a cleaned radius.

    A negative radius is missing when serving and counts as 0 when training.
    """
    if mode == "train":
        return F.when(radius < 0, F.lit(0.0)).otherwise(F.log1p(radius))
    if mode == "serve":
        return F.when(radius >= 0, F.log1p(radius))
    raise ValueError(f"unknown mode {mode!r}")


def concentration(r90: Column, r50: Column) -> Column:
    """``petroR90_r / petroR50_r``; NULL when the divisor is 0 or either is missing."""
    return F.when(r50 != 0, r90 / r50)


def feature_columns(raw: dict, mode: str = "serve", limit: float = SENTINEL_LIMIT) -> dict:
    """The 16 ordered features from a mapping of raw field name -> Column.

    Returns ``{feature name: Column}`` in model order.  Every raw input is
    cleaned with :func:`present` first.
    """
    clean = {k: present(v, limit) for k, v in raw.items()}
    out = {f"dered_{b}": clean[f"dered_{b}"] for b in BANDS}
    for name, (a, b) in (("g_r", ("g", "r")), ("u_g", ("u", "g")),
                         ("r_i", ("r", "i")), ("i_z", ("i", "z"))):
        out[name] = colour(clean[f"dered_{a}"], clean[f"dered_{b}"])
    for r in RADII:
        out[f"log_{r}"] = log_size(clean[r], mode)
    out["fracDeV_r"] = clean["fracDeV_r"]
    out["conc_r"] = concentration(clean["petroR90_r"], clean["petroR50_r"])
    return {f: out[f] for f in FEATURES}


def encode_target(z) -> Column:
    """Redshift to the model target ``log1p(z)``."""
    return F.log1p(col_of(z))


def decode_target(t) -> Column:
    """Model target back to redshift, ``expm1(t)``."""
    return F.expm1(col_of(t))
