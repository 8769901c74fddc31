"""Job status responses: parsing status and error bodies.

A status request returns one of four shapes: a bare job object, an array
whose first element is the job, or an object whose ``value`` or ``items``
array also holds older instances of the job (the newest start wins). Bodies
are parsed once into a VARIANT with ``try_parse_json``, so text that is not
JSON (``Bad Gateway``, an empty body, a cut-short object) becomes NULL
instead of failing the job.

The parsers are DataFrame transforms that add one struct column. They work
in stages (parse, pick the job object, read its fields), each a separate
projection: the optimizer does not merge a projection into the next when
that would repeat an expensive expression, so every body is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Status values that end a job; compared ignoring case.
TERMINAL_STATUSES = ("completed", "failed", "cancelled")

#: Error code that marks a request refused for lack of privileges.
INSUFFICIENT_PRIVILEGES = "insufficientprivileges"


def _get(v: Column, path: str, typ: str = "string") -> Column:
    return F.try_variant_get(v, path, typ)


def whole_json(body: Column) -> Column:
    """The body as a VARIANT, or NULL unless all of its text is one JSON value.

    The parser stops after the first value and ignores what follows. So the body is
    read as the first of two elements of an array, the second being the body's own
    hash: text after the value makes the array invalid, longer, or end without the hash.
    """
    seal = F.xxhash64(body)
    sealed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), seal.cast("string"), F.lit("]"))),
                               "$", "array<variant>")
    # As the element of an array, the parsed body is a variable of the lambda and is parsed once.
    return F.get(F.transform(F.array(sealed), lambda s: F.when(
        (F.size(s) == 2) & (F.try_variant_get(F.get(s, 1), "$", "bigint") == seal), F.get(s, 0))), 0)


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object: only an object casts to a
    struct (here one without fields, which reads nothing from it)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def parse_utc(text: Column) -> Column:
    """ISO-8601 text to a timestamp (UTC when no offset is given); NULL when
    the text is NULL, lacks a date or cannot be parsed."""
    return F.when(text.rlike("^\\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("timestamp"))


def is_terminal(status: Column) -> Column:
    """Completed, Failed or Cancelled in any case; NULL is not terminal."""
    return F.coalesce(F.lower(status).isin(*TERMINAL_STATUSES), F.lit(False))


def _newest(arr: Column) -> Column:
    """Element with the greatest startTimeUtc (NULL last, ties to the earlier
    element) of a variant array, or NULL for an empty array."""
    starts = F.transform(arr, lambda e, i: F.struct(
        parse_utc(_get(e, "$.startTimeUtc")).alias("t"), (-i).alias("neg_i")))
    ranked = F.transform(starts, lambda s: F.struct(
        s["t"].isNotNull().alias("has"), s["t"].alias("t"), s["neg_i"].alias("neg_i")))
    return F.when(F.size(arr) > 0, F.get(arr, -F.array_max(ranked)["neg_i"]))


def with_job_status(df: DataFrame, body: str = "body", out: str = "job_status") -> DataFrame:
    """Add ``out``: a struct of ``status, start_time, end_time,
    failure_reason, is_terminal`` read from the job object of the status body
    in column ``body``, or NULL when the body yields no job object."""
    v, arr, value, items, obj = (f"__{out}_{n}" for n in ("v", "arr", "value", "items", "obj"))
    staged = df.withColumn(v, whole_json(F.col(body)))
    staged = staged.withColumns({arr: _get(F.col(v), "$", "array<variant>"),
                                 value: _get(F.col(v), "$.value", "array<variant>"),
                                 items: _get(F.col(v), "$.items", "array<variant>")})
    pick = (F.when(F.col(arr).isNotNull(), F.get(F.col(arr), 0))
            .when(F.col(value).isNotNull(), _newest(F.col(value)))
            .when(F.col(items).isNotNull(), _newest(F.col(items)))
            .otherwise(F.col(v)))
    staged = staged.withColumn(obj, pick)
    o = F.col(obj)
    status = _get(o, "$.status")
    staged = staged.withColumn(out, F.when(is_object(o), F.struct(
        status.alias("status"),
        parse_utc(_get(o, "$.startTimeUtc")).alias("start_time"),
        parse_utc(_get(o, "$.endTimeUtc")).alias("end_time"),
        _get(o, "$.failureReason").alias("failure_reason"),
        is_terminal(status).alias("is_terminal"))))
    return staged.drop(v, arr, value, items, obj)


def with_error_fields(df: DataFrame, body: str = "body", out: str = "error") -> DataFrame:
    """Add ``out``: a struct of ``request_id, error_code, message,
    insufficient_privileges`` from an error body.

    An object with ``errorCode`` is an API error (requestId, errorCode,
    message); an object with ``error`` is a token error (error,
    error_description); anything else keeps the raw text as the message.
    """
    v, kind = f"__{out}_v", f"__{out}_kind"
    staged = df.withColumn(v, whole_json(F.col(body)))
    j = F.col(v)
    obj = is_object(j)
    staged = staged.withColumn(kind, F.when(
        obj & F.variant_get(j, "$.errorCode", "variant").isNotNull(), F.lit("api")).when(
        obj & F.variant_get(j, "$.error", "variant").isNotNull(), F.lit("token")))
    api, token = F.col(kind) == "api", F.col(kind) == "token"
    code = F.when(api, _get(j, "$.errorCode")).when(token, _get(j, "$.error"))
    staged = staged.withColumn(out, F.struct(
        F.when(api, _get(j, "$.requestId")).alias("request_id"),
        code.alias("error_code"),
        F.when(api, _get(j, "$.message")).when(token, _get(j, "$.error_description"))
         .otherwise(F.col(body)).alias("message"),
        F.coalesce(F.lower(code) == F.lit(INSUFFICIENT_PRIVILEGES), F.lit(False))
         .alias("insufficient_privileges")))
    return staged.drop(v, kind)
