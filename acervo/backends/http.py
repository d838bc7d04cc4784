"""HTTP requests from inside tasks."""

import threading
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing
from dataclasses import dataclass, field, replace
from itertools import batched
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from acervo.functions.columns import ColumnOrName, column

OK = 200
THROTTLED = 429
MAX_BUFFERED_RESPONSES = 512
MAX_IN_FLIGHT = 50

_RESPONSE_TYPE = pa.struct(
    [
        ("attempt", pa.int32()),
        ("status", pa.int32()),
        ("body", pa.string()),
        ("error", pa.string()),
    ]
)


class _Response(NamedTuple):
    attempt: int
    status: int | None = None
    body: str | None = None
    error: str | None = None


def _create_session() -> Any:
    import requests

    return requests.Session()


@dataclass(frozen=True)
class HttpClient:
    """Sends up to `concurrency` requests at a time from each task.

    `open_session` returns something that behaves like `requests.Session`. Pass credentials in
    `headers`: they are kept out of query plans, and errors name only the kind of failure.
    """

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    concurrency: int = 16
    timeout_seconds: float = 60.0
    backoff_seconds: float = 0.5
    open_session: Callable[[], Any] = _create_session

    def within(self, max_in_flight: int) -> tuple[int, "HttpClient"]:
        """A number of tasks and a client for each, which together stay within `max_in_flight`."""
        if max_in_flight < 1:
            raise ValueError("the bound on requests in flight allows none at all")
        tasks = -(-max_in_flight // self.concurrency)
        return tasks, replace(self, concurrency=max_in_flight // tasks)

    def get(self, url: ColumnOrName, max_attempts: int) -> Column:
        """The last reply to each address, as a struct of attempt, status, body and error."""
        return self._call("GET", column(url), F.lit(None).cast("string"), max_attempts)

    def post_json(self, url: str, body: Column, max_attempts: int) -> Column:
        """The last reply to each body. Nothing is sent for a null body."""
        return self._call("POST", F.when(body.isNotNull(), url), body, max_attempts)

    def _call(
        self, method: str, url: Column, body: Column, max_attempts: int
    ) -> Column:
        @F.arrow_udf(from_arrow_type(_RESPONSE_TYPE))
        def http_request(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            local = threading.local()

            def send(request: dict) -> _Response:
                if request["url"] is None:
                    return _Response(attempt=0)
                if not hasattr(local, "session"):
                    local.session = sessions.enter_context(closing(self.open_session()))
                return self._retry(local.session, method, max_attempts, **request)

            with ExitStack() as sessions, ThreadPoolExecutor(self.concurrency) as pool:
                for requests in batches:
                    for group in batched(requests.to_pylist(), MAX_BUFFERED_RESPONSES):
                        yield pa.array(list(pool.map(send, group)), _RESPONSE_TYPE)

        # The optimizer may evaluate a deterministic function several times per row.
        return http_request.asNondeterministic()(
            F.struct(url.alias("url"), body.alias("body"))
        )

    def _retry(
        self, session: Any, method: str, max_attempts: int, url: str, body: str | None
    ) -> _Response:
        headers = dict(self.headers) | (
            {"Content-Type": "application/json"} if body else {}
        )
        options = {"headers": headers, "timeout": self.timeout_seconds}
        for attempt in range(1, max_attempts + 1):
            try:
                response = session.request(
                    method, url, data=body and body.encode(), **options
                )
                reply = _Response(attempt, response.status_code, _decode_body(response))
            except (OSError, ValueError) as failure:
                reply = _Response(attempt, error=type(failure).__name__)
            if reply.status == OK or attempt == max_attempts:
                return reply
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
        raise ValueError("max_attempts must be at least 1")


def _decode_body(response: Any) -> str:
    """The body in its declared character set, else as UTF-8; `requests` would assume Latin-1."""
    if "charset" in response.headers.get("Content-Type", "").lower():
        return response.text
    return response.content.decode("utf-8", errors="replace")
