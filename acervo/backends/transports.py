"""Transports that fetch pages for a DataFrame of URLs."""

from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.backends.http import MAX_IN_FLIGHT, OK, HttpClient
from acervo.functions.paths import host

USER_AGENT = "Mozilla/5.0 (compatible; acervo)"


class Transport(Protocol):
    def request(self, urls: DataFrame, max_attempts: int) -> DataFrame:
        """Request each `url` until it returns HTTP 200, up to `max_attempts` times.

        Adds the final attempt's `attempt`, `status`, `body` and `error` to every row. Connection
        failures produce a null status and never raise.
        """


@dataclass(frozen=True)
class HttpTransport:
    """Fetches live pages with cluster-wide limits on total and per-host concurrency.

    The limits need no coordination: the task count and threads per task are fixed, and each
    host's URLs are partitioned across a bounded subset of those tasks.
    """

    client: HttpClient = HttpClient(headers={"User-Agent": USER_AGENT})
    max_in_flight: int = MAX_IN_FLIGHT
    max_per_host: int | None = None

    def request(self, urls: DataFrame, max_attempts: int) -> DataFrame:
        host_limit = self.max_per_host or self.max_in_flight
        capped_client = replace(
            self.client, concurrency=min(self.client.concurrency, host_limit)
        )
        num_tasks, client = capped_client.within(self.max_in_flight)
        salt = F.pmod(
            F.xxhash64("url"), min(host_limit // client.concurrency, num_tasks)
        )
        partition_id = F.pmod(F.hash(host("url")) + salt, num_tasks).cast("int")
        partitioned_urls = urls.repartitionById(num_tasks, partition_id)
        responses = partitioned_urls.withColumn(
            "_reply", client.get("url", max_attempts)
        )
        return responses.select(*urls.columns, "_reply.*")


@dataclass(frozen=True, eq=False)
class RecordedTransport:
    """Replays `url, attempt, status, body` records. A missing row counts as a connection error."""

    replies: DataFrame

    def request(self, urls: DataFrame, max_attempts: int) -> DataFrame:
        attempt = F.col("attempt")
        is_terminal = (F.col("status") == OK) | (attempt == max_attempts)
        responses = self.replies.join(urls.select("url"), "url", "left_semi")
        terminal_responses = responses.where(
            attempt.between(1, max_attempts) & is_terminal
        )
        # Aggregate each column separately so column pruning can skip `body` when it is unused.
        agg_exprs = [
            F.min_by(name, attempt).alias(name)
            for name in ("attempt", "status", "body")
        ]
        final_responses = terminal_responses.groupBy("url").agg(*agg_exprs)
        return urls.join(final_responses, "url", "left").withColumns(
            {
                "attempt": F.coalesce(attempt, F.lit(max_attempts)),
                "error": F.when(F.isnull("status"), "ConnectionError"),
            }
        )
