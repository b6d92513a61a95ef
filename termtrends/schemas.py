"""Explicit schemas of every stored relation. Reads never infer a schema."""

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
DT, TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ARCHIVE_DOCS = _struct(
    ("publication", S),
    ("archive_year", I),
    ("archive_month", I),
    ("landed_at", TS),
    ("headline", _struct(("main", S))),
    ("pub_date", S),
    ("byline", _struct(("original", S))),
    ("news_desk", S),
    ("web_url", S),
)

# One landed archive file: the documents sit under response.docs.
ARCHIVE_FILE = _struct(
    (
        "response",
        _struct(
            (
                "docs",
                T.ArrayType(
                    _struct(
                        ("headline", _struct(("main", S))),
                        ("pub_date", S),
                        ("byline", _struct(("original", S))),
                        ("news_desk", S),
                        ("web_url", S),
                    )
                ),
            )
        ),
    )
)

RAW_ARTICLES = _struct(
    ("publication", S),
    ("headline", S),
    ("publication_date", TS),
    ("author", S),
    ("news_desk", S),
    ("url", S),
    ("_etl_loaded_at_date", TS),
)

STAGED_ARTICLES = _struct(
    ("headline_id", L),
    ("publication", S),
    ("headline", S),
    ("publication_date", DT),
    ("author", S),
    ("news_desk", S),
    ("url", S),
)

STOP_LIST = _struct(("stop_word", S))

DAILY_TERM_COUNTS = _struct(
    ("publication", S),
    ("publication_date", DT),
    ("headline_term", S),
    ("stop_word", I),
    ("frequency", L),
)
DAILY_TOTALS = _struct(("publication", S), ("publication_date", DT), ("total_frequency", L))
TERM_TOTALS = _struct(("publication", S), ("headline_term", S), ("total_frequency", L))

MODEL_RUNS = _struct(
    ("model_run_id", L),
    ("created_by", S),
    ("created_at", TS),
    ("publication", S),
    ("min_publication_date", DT),
    ("max_publication_date", DT),
)

MODEL_OUTPUTS = _struct(
    ("model_output_id", L),
    ("headline_term", S),
    ("coef_intercept", D),
    ("coef_time", D),
    ("rse_time", D),
    ("p_value_time", D),
    ("model_run_id", L),
)

WINDOW_REQUESTS = _struct(
    ("request_id", L),
    ("publication", S),
    ("as_at", DT),
    ("horizon_months", I),
    ("requested_by", S),
    ("requested_at", TS),
)

CHECK_RESULTS = _struct(("check", S), ("relation", S), ("column", S), ("violations", L))

TABLES = {
    "archive_docs": ARCHIVE_DOCS,
    "loaded_articles": RAW_ARTICLES,
    "stop_list": STOP_LIST,
    "model_runs": MODEL_RUNS,
    "model_outputs": MODEL_OUTPUTS,
    "window_requests": WINDOW_REQUESTS,
}
