"""Feature encoding: categorical values to position-tagged tokens.

A row of categorical fields becomes a sparse 0/1 vector held as a list of
tokens.  Field ``k`` (counted from 1) with value ``v`` gives ``"k#v"``;
missing values (NULL or the empty string) give nothing but keep their
position; every row ends with the intercept token ``"bias"``.  Text is kept
exactly: no trimming, case folding or Unicode normalisation, so ``" x"``,
``"X"`` and ``"x"`` are three different tokens.

The packed text form joins the fields with commas, the trainer's native
input.  Splitting it keeps empty pieces (trailing ones too), so a value that
itself holds a comma shifts every later position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BIAS = "bias"

# Model fields of the impression log and scoring requests, in position order.
IMPRESSION_FIELDS = ("item", "item_group", "brand", "flag_a", "flag_b", "flag_c")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_text(c) -> Column:
    """A field's text: strings as stored, numbers (0/1 flags) printed plainly."""
    return _col(c).cast("string")


def is_present(c) -> Column:
    """True when a field holds a value (neither NULL nor the empty string)."""
    t = field_text(c)
    return t.isNotNull() & (t != F.lit(""))


def _tagged(k: int, c) -> Column:
    return F.concat(F.lit(f"{k}#"), field_text(c))


def place_tokens(*cols) -> list[Column]:
    """The ``k#v`` token of every field, NULL where it is missing."""
    return [F.when(is_present(c), _tagged(k, c)) for k, c in enumerate(cols, start=1)]


def field_tokens(*cols) -> Column:
    """array<string> of ``k#v`` tokens for present fields, in order, then ``bias``."""
    # Joined from arrays of one or no token, which Spark compiles; array_compact is interpreted for each row.
    none = F.array().cast("array<string>")
    found = [F.when(is_present(c), F.array(_tagged(k, c))).otherwise(none) for k, c in enumerate(cols, start=1)]
    return F.concat(*found, F.array(F.lit(BIAS)))


def named_tokens(*cols) -> Column:
    """``field_tokens`` as the column ``tokens``, which notes how many it can hold."""
    return field_tokens(*cols).alias("tokens", metadata={"places": len(cols) + 1})


def pack_fields(*cols) -> Column:
    """Comma-joined text of the fields, NULL written as the empty string."""
    return F.concat_ws(",", *[F.coalesce(field_text(c), F.lit("")) for c in cols])


def split_packed(c) -> Column:
    """Pieces of a packed text, empty pieces kept; NULL counts as ``''``."""
    return F.split(F.coalesce(_col(c), F.lit("")), ",", -1)


def packed_tokens(c) -> Column:
    """Token list of a packed text: ``k#piece`` for non-empty pieces, then ``bias``."""
    tagged = F.transform(
        split_packed(c),
        lambda piece, i: F.when(
            piece != F.lit(""), F.concat((i + 1).cast("string"), F.lit("#"), piece)
        ),
    )
    return F.array_append(F.array_compact(tagged), F.lit(BIAS))


def packed_field_count(c) -> Column:
    """Number of positions of a packed text (commas + 1); 0 for NULL or ``''``."""
    t = _col(c)
    return (
        F.when(t.isNull() | (t == F.lit("")), F.lit(0))
        .otherwise(F.size(F.split(t, ",", -1)))
        .cast("int")
    )


def token_field(feature) -> Column:
    """The field part of a token: text before the first ``#`` (``bias`` for bias)."""
    return F.substring_index(_col(feature), "#", 1)


def token_position(feature) -> Column:
    """1-based field position of a token, NULL for ``bias``."""
    return F.when(_col(feature) != F.lit(BIAS), token_field(feature).try_cast("int"))
