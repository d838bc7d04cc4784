"""In-process fakes for HTTP clients and models that log their calls to a file."""

import json
import time
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace

from acervo.backends.encoders import Encoder, HashingEncoder


def append_log_entry(log: Path, entry) -> None:
    with log.open("a") as file:
        file.write(json.dumps(entry) + "\n")


def recorded(log: Path) -> list:
    return (
        [json.loads(line) for line in log.read_text().splitlines()]
        if log.exists()
        else []
    )


def response(status: int, body: str) -> SimpleNamespace:
    return SimpleNamespace(status_code=status, content=body.encode(), headers={})


class ScriptedHttpClient:
    """The n-th request for `http://h/500-x-200` gets the n-th status in its path; x is no reply."""

    def __init__(self, log: Path):
        self.log, self.seen = log, []

    def request(self, method, url, **options):
        append_log_entry(self.log, url)
        self.seen.append(url)
        status = url.rpartition("/")[2].split("-")[self.seen.count(url) - 1]
        if status == "x":
            raise ConnectionError(f"cannot reach {url} with {options['headers']}")
        return response(int(status), f"página {url}")

    def close(self):
        pass


class CyclicLinksHttpClient(ScriptedHttpClient):
    """Serve a cycle of five pages, each linking to itself and to the next."""

    def request(self, method, url, **options):
        append_log_entry(self.log, url)
        return response(
            200, f"<a href={url}></a><a href=http://h/{(int(url[-1]) + 1) % 5}></a>"
        )


class SlowHttpClient(ScriptedHttpClient):
    """Simulate latency and log each request's start and end times."""

    def request(self, method, url, **options):
        start_time = time.time()
        time.sleep(0.05)
        append_log_entry(self.log, [url, start_time, time.time()])
        return response(200, "{}")


def max_concurrent_requests(log: Path, url_substring: str = "") -> int:
    spans = [span for url, *span in recorded(log) if url_substring in url]
    return max(
        sum(start <= timestamp < end for start, end in spans) for timestamp, _ in spans
    )


class FakeHostedModels(ScriptedHttpClient):
    """Fake model endpoints that return HTTP 500 when the text contains `break <endpoint URL>`."""

    def request(self, method, url, data, **options):
        payload = json.loads(data)
        text = (payload.get("content") or payload["contents"][0])["parts"][0]["text"]
        append_log_entry(self.log, [url, text])
        if f"break {url}" in text:
            return response(500, "")
        body = {"candidates": [{"content": {"parts": [{"text": " Legislação.\n"}]}}]}
        return response(
            200, json.dumps(body | {"embedding": {"values": [len(text), 0.5]}})
        )


@dataclass(frozen=True)
class SpyEncoder(Encoder):
    """Log each batch and delegate to `HashingEncoder`, raising an error on the text 'poison'."""

    log: Path
    width: int = 64

    def encode(self, texts, max_tokens=None):
        append_log_entry(self.log, [text[:200] for text in texts])
        if "poison" in texts:
            raise RuntimeError("the encoder failed")
        return HashingEncoder(self.width).encode(texts, max_tokens)
