"""Language model clients and the code that calls them inside Spark tasks."""

from __future__ import annotations

import json
import os
import sys
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from watchmill.domain import GENRE_HINTS, LABEL_DELIMITER
from watchmill.errors import ConfigurationError
from watchmill.session import get_setting

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RETRYABLE_STATUSES = frozenset({408, 429, 500, 502, 503, 504})
_RESPONSE_LOG_SCHEMA = pa.schema(
    [
        ("call_id", pa.int64()),
        ("batch_id", pa.string()),
        ("finished_at", pa.timestamp("us")),
        ("keywords", pa.list_(pa.string())),
        ("response", pa.string()),
        ("error", pa.string()),
    ]
)


@dataclass(frozen=True)
class SamplingParams:
    """Decoding settings. The defaults give reproducible output and enough tokens for a full batch."""

    temperature: float = 0.0
    top_p: float = 0.9
    max_tokens: int = 8192


class LanguageModel(Protocol):
    """Interface for a picklable model that generates text from a prompt."""

    name: str

    def complete(self, prompt: str, sampling: SamplingParams) -> str:
        """Return the completion for one prompt, or raise an error."""


@dataclass(frozen=True)
class ChatEndpoint:
    """Client for an HTTP chat-completions API.

    The API key is read from the executor's environment, so it is never serialized with a task.
    """

    base_url: str
    name: str
    api_key_variable: str = "WATCHMILL_MODEL_KEY"
    timeout_seconds: float = 600.0
    retries: int = 3
    first_pause_seconds: float = 2.0

    def complete(self, prompt: str, sampling: SamplingParams) -> str:
        messages = [{"role": "user", "content": prompt}]
        body = json.dumps(
            {"model": self.name, "messages": messages, **asdict(sampling)}
        ).encode()
        for attempt in range(self.retries):
            try:
                return self._post(body)
            except OSError as error:
                is_http_error = isinstance(error, urllib.error.HTTPError)
                if is_http_error and error.code not in _RETRYABLE_STATUSES:
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._post(body)

    def _post(self, body: bytes) -> str:
        headers = {"Content-Type": "application/json"}
        if api_key := os.environ.get(self.api_key_variable):
            headers["Authorization"] = f"Bearer {api_key}"
        url = f"{self.base_url.rstrip('/')}/chat/completions"
        request = urllib.request.Request(url, body, headers)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def parse_prompt_keywords(prompt: str) -> list[str]:
    """Parse the keywords from the JSON array on the last line of a prompt."""
    return json.loads(prompt.rpartition("\n")[2])


@dataclass(frozen=True)
class HintModel:
    """Offline stub for the genre model that classifies keywords using only ``GENRE_HINTS``."""

    name: str = "stand-in:hints"

    def complete(self, prompt: str, sampling: SamplingParams) -> str:
        return "\n".join(
            f"{keyword} {LABEL_DELIMITER} {self._genre(keyword.lower())}"
            for keyword in parse_prompt_keywords(prompt)
        )

    @staticmethod
    def _genre(text: str) -> str:
        matches = (
            genre
            for genre, terms in GENRE_HINTS.items()
            if any(t in text for t in terms)
        )
        return next(matches, "Other")


def configured_model(spark: SparkSession) -> ChatEndpoint | None:
    """Return the endpoint configured by ``model.url`` and ``model.name``, or None if no URL is set."""
    url = get_setting(spark, "model.url")
    name = get_setting(spark, "model.name")
    if url is None:
        return None
    if name is None:
        raise ConfigurationError("model.url is set but model.name is not")
    return ChatEndpoint(url, name)


@dataclass(frozen=True)
class ModelCaller:
    """Calls the model sequentially for each prompt in a partition and yields response log rows."""

    model: LanguageModel
    sampling: SamplingParams

    def __call__(
        self, record_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            log_rows = [self._call(**row) for row in record_batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(log_rows, schema=_RESPONSE_LOG_SCHEMA)

    def _call(self, batch_id: str, keywords: list[str], prompt: str) -> dict:
        response = error = None
        try:
            # A response truncated inside a surrogate pair cannot be stored as UTF-8.
            response = (
                self.model.complete(prompt, self.sampling)
                .encode(errors="replace")
                .decode()
            )
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
        return {
            "call_id": uuid.uuid4().int % 2**62,
            "batch_id": batch_id,
            "finished_at": datetime.now(timezone.utc).replace(tzinfo=None),
            "keywords": keywords,
            "response": response,
            "error": error,
        }
