"""Replay archived input through a streaming job to see what it would have produced."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsquality.streaming.runner import StreamJob
from tsquality.workspace import generate_unique_path

Job = TypeVar("Job", bound=StreamJob)


def replay_archive(
    job_factory: Callable[[SparkSession, str], Job],
    archive: DataFrame,
    arrival: str = "received_at",
    num_intervals: int = 3,
) -> Job:
    """Replay the archive into a new inbox in equal intervals of `arrival` time, and return the last job instance.

    The stream stops after each interval. The next interval is processed by a new job instance, which
    recovers its state only from what earlier runs persisted in the job folder.
    """
    spark = archive.sparkSession
    inbox = generate_unique_path(spark, "inbox")
    folder = generate_unique_path(spark, "stream")
    min_micros, max_micros = archive.agg(
        F.unix_micros(F.min(arrival)), F.unix_micros(F.max(arrival))
    ).first()
    if min_micros is None:
        return job_factory(spark, folder)
    interval_micros = (max_micros - min_micros) // num_intervals + 1
    for start in range(min_micros, max_micros + 1, interval_micros):
        bounds = (
            F.timestamp_micros(F.lit(micros))
            for micros in (start, start + interval_micros - 1)
        )
        job = job_factory(spark, folder)
        job.deliver(archive.where(F.col(arrival).between(*bounds)), inbox)
        job.catch_up(inbox)
    return job
