"""Positional payload decoding.

A payload is comma-separated text. A count sits in token *i* (1-based) after a label of
fixed width; labels are never checked and surplus tokens are ignored. The rest of the token
must be an optional sign followed by ASCII digits that fit a signed 64-bit integer. A bare
cast would also accept surrounding blanks or a decimal part, so the text is checked first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridership.specs import ReportSpec

# Optional sign, then one or more ASCII digits, nothing else (\A and \z anchor the whole text).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Why a payload fails to decode, in the order the checks apply to each token.
REASON_NULL = "null"
REASON_MISSING = "missing_token"
REASON_EMPTY = "empty_number"
REASON_NOT_INTEGER = "not_integer"
REASON_OVERFLOW = "overflow"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_tokens(result: Column | str) -> Column:
    """The payload split at every comma; empty tokens, also trailing ones, are kept."""
    return F.split(_col(result), ",", -1)


def _token(tokens: Column, token: int) -> Column:
    return F.get(tokens, token - 1)


def _rest(tok: Column, width: int) -> Column:
    return F.substr(tok, F.lit(width + 1))


def _count(tok: Column, width: int) -> Column:
    rest = _rest(tok, width)
    return F.when(rest.rlike(INTEGER_PATTERN), rest.try_cast("long"))


def positional_count(result: Column | str, token: int, width: int) -> Column:
    """The integer after a ``width``-character prefix in token ``token`` (1-based), or null.

    Null when the payload is null, the token is missing or no longer than the prefix, or
    the rest is not a sign-and-digits integer that fits a long.
    """
    return _count(_token(payload_tokens(result), token), width)


def field_reason(tokens: Column, token: int, width: int) -> Column:
    """Why one token fails to decode, or null when it decodes."""
    tok = _token(tokens, token)
    rest = _rest(tok, width)
    return (
        F.when(tok.isNull(), F.lit(REASON_MISSING))
        .when(F.length(tok) <= width, F.lit(REASON_EMPTY))
        .when(~rest.rlike(INTEGER_PATTERN), F.lit(REASON_NOT_INTEGER))
        .when(rest.try_cast("long").isNull(), F.lit(REASON_OVERFLOW))
    )


def payload_reason(result: Column | str, spec: ReportSpec) -> Column:
    """Why a payload fails to decode under ``spec``: the first failing token wins.

    Null for a payload that decodes.
    """
    result = _col(result)
    tokens = payload_tokens(result)
    per_token = [field_reason(tokens, f.token, f.width) for f in spec.fields_in_token_order]
    return F.when(result.isNull(), F.lit(REASON_NULL)).otherwise(F.coalesce(*per_token))


def token_counts(tokens: Column | str, spec: ReportSpec) -> list[Column]:
    """The counts of ``spec`` in field order from an already split payload; null on failure."""
    tokens = _col(tokens)
    return [_count(_token(tokens, f.token), f.width) for f in spec.fields]


def raw_counts(tokens: Column | str, spec: ReportSpec) -> Column:
    """All counts of ``spec`` as one array in field order, from an already split payload.

    A field that fails to decode is null in the array.
    """
    return F.array(*token_counts(tokens, spec))


def tokens_reason(result: Column | str, tokens: Column | str, spec: ReportSpec) -> Column:
    """``payload_reason`` from the payload and its already split tokens."""
    result, tokens = _col(result), _col(tokens)
    per_token = [field_reason(tokens, f.token, f.width) for f in spec.fields_in_token_order]
    return F.when(result.isNull(), F.lit(REASON_NULL)).otherwise(F.coalesce(*per_token))


def parsed_counts(result: Column | str, spec: ReportSpec) -> Column:
    """All counts of ``spec`` as one array in field order, or null when any fails to decode.

    Project this once and read its elements, so each token is parsed once per record.
    """
    tokens = payload_tokens(result)
    parsed = F.array(*[_count(_token(tokens, f.token), f.width) for f in spec.fields])
    complete = parsed[0].isNotNull()
    for i in range(1, len(spec.fields)):
        complete = complete & parsed[i].isNotNull()
    return F.when(complete, parsed)


def decoded_fields(result: Column | str, spec: ReportSpec) -> dict[str, Column]:
    """One count column per field of ``spec`` plus ``valid``, true when every field decodes.

    A payload decodes only as a whole: when any field fails, every count is null. The
    columns are expressions; ``ridership.operators.decode.decode`` projects the parsed
    array first so that the payload is parsed once.
    """
    parsed = parsed_counts(result, spec)
    out = {f.name: parsed[i] for i, f in enumerate(spec.fields)}
    out["valid"] = parsed.isNotNull()
    return out
