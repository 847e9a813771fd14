"""Queue notifications for published reports. A separate mailer reads and sends them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode, lit

from rollbook.functions.dates import date_literal
from rollbook.options import InvalidOption
from rollbook.sources.bundles import Bundle
from rollbook.sources.stored import StoredTable


@dataclass(frozen=True)
class Notice:
    """Recipients and content of a report notification."""

    recipients: Sequence[str]
    subject: str
    body: str = ""
    sender: str | None = None

    def __post_init__(self) -> None:
        if not self.recipients:
            raise InvalidOption("A notice needs a recipient")


def queue_notice(notice: Notice, bundle: Bundle, out_dir: str) -> DataFrame:
    """Queue one message per recipient in ``<out_dir>/notices`` and return this run's messages.

    Tables can be too large to email, so ``attachments`` lists their paths. Each recipient is
    notified once per run, so reissuing a report queues a new notification.
    """
    messages = bundle.spark.range(1, numPartitions=1).select(
        date_literal(bundle.start_date).alias("start_date"),
        date_literal(bundle.end_date).alias("end_date"),
        lit(notice.sender).cast("string").alias("sender"),
        explode(array_distinct(lit(list(notice.recipients)))).alias("recipient"),
        lit(notice.subject).alias("subject"),
        lit(notice.body).alias("body"),
        lit(list(bundle.paths.values())).alias("attachments"),
    )
    notices = StoredTable(
        bundle.spark, f"{out_dir}/notices", "start_date", messages.schema
    )
    partitions = [bundle.start_date]
    join_keys = ["recipient", "attachments"]
    notices.append(messages.join(notices.read(partitions), join_keys, "left_anti"))
    return notices.read(partitions).join(messages, "attachments", "left_semi")
