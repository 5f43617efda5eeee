"""Independent SQL statements of the tip-model input and its feature summary (DuckDB dialect)."""

TIP_FEATURE_TABLE_SQL = """
SELECT passenger_count, trip_distance, CAST(PULocationID AS VARCHAR) AS PULocationID,
       CAST(DOLocationID AS VARCHAR) AS DOLocationID, CAST(payment_type AS VARCHAR) AS payment_type,
       fare_amount, tolls_amount, tip_amount
FROM yellow_trips WHERE fare_amount IS NOT NULL AND fare_amount <> 0
"""

_INPUT = f"SELECT * FROM ({TIP_FEATURE_TABLE_SQL}) f WHERE tip_amount IS NOT NULL"


def _numeric(col: str) -> str:
    return (f"SELECT '{col}' AS input, CAST(min({col}) AS DOUBLE) AS min, CAST(max({col}) AS DOUBLE) AS max, "
            f"avg({col}) AS mean, quantile_cont({col}, 0.5) AS median, stddev_samp({col}) AS stddev, "
            f"CAST(NULL AS BIGINT) AS category_count, count(*) - count({col}) AS null_count FROM i")


def _category(col: str) -> str:
    return (f"SELECT '{col}', NULL, NULL, NULL, NULL, NULL, count(DISTINCT {col}), "
            f"count(*) - count({col}) FROM i")


TIP_FEATURE_INFO_SQL = f"WITH i AS ({_INPUT})\n" + "\nUNION ALL\n".join(
    [_numeric(c) for c in ["passenger_count", "trip_distance"]]
    + [_category(c) for c in ["PULocationID", "DOLocationID", "payment_type"]]
    + [_numeric(c) for c in ["fare_amount", "tolls_amount"]])
