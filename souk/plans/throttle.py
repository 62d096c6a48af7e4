"""Rate-limit jobs over the collected service logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import throttle as th
from souk.sources import logs
from souk.sources.tables import Tables


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return logs.read_request_log(Tables(spark, base).request_log)


def token_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Every completed request labelled by the per-address global bucket."""
    return th.global_limit(_requests(spark, base))


def throttle_by_policy(spark: SparkSession, base: str) -> DataFrame:
    """Every completed request through the stacked gateway, global and login limits."""
    return th.throttle_by_policy(_requests(spark, base))


def request_log_audit(spark: SparkSession, base: str) -> DataFrame:
    """Traffic and throttling per client address."""
    return request_log_audit_outputs(spark, base)["audit"]


def request_log_audit_outputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The parsed request table, the per-request verdicts and the per-address audit."""
    requests = _requests(spark, base)
    verdicts = th.throttle_by_policy(requests)
    return {"requests": requests, "verdicts": verdicts, "audit": th.request_log_audit(requests, verdicts)}
