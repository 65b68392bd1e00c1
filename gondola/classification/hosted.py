"""A classifier backed by a hosted language model with a chat-completions API."""

import json
import logging
import os
import random
import time
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError

from pyspark.sql import SparkSession

from gondola.classification.classifiers import FAILED_CALL, Completion, Request

URL_CONFIG_KEY = "spark.gondola.model.url"
NAME_CONFIG_KEY = "spark.gondola.model.name"

# These status codes indicate a misconfigured endpoint, so every other call would fail too.
_CONFIG_ERROR_STATUSES = (
    HTTPStatus.UNAUTHORIZED,
    HTTPStatus.FORBIDDEN,
    HTTPStatus.NOT_FOUND,
)
_RETRYABLE_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)

_log = logging.getLogger(__name__)


def send_over_http(request: urllib.request.Request, timeout: float) -> bytes:
    """Send the HTTP request and return the response body."""
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class HostedModel:
    """Sends each prompt to ``url``, retrying transient failures with exponential backoff and jitter.

    The access token is read on the executors from the environment variable named by ``token_variable``, so it never
    appears in a query plan, a serialized task or a log.
    """

    url: str
    model: str
    token_variable: str = "GONDOLA_MODEL_TOKEN"
    timeout_seconds: float = 120.0
    tries: int = 5
    first_pause_seconds: float = 1.0
    send: Callable[[urllib.request.Request, float], bytes] = send_over_http

    @classmethod
    def from_session(cls, spark: SparkSession) -> "HostedModel | None":
        """Create a model from the Spark session config, or return None if no URL is configured."""
        url = spark.conf.get(URL_CONFIG_KEY, None)
        return cls(url, spark.conf.get(NAME_CONFIG_KEY)) if url else None

    def __call__(self, request: Request) -> Completion:
        retry_after = 0.0
        for attempt in range(self.tries):
            if attempt:
                time.sleep(
                    max(retry_after, self.first_pause_seconds * 2 ** (attempt - 1))
                    * random.uniform(1, 1.5)
                )
            try:
                return _parse_completion(
                    self.send(self._post(request), self.timeout_seconds)
                )
            except HTTPError as error:
                if error.code in _CONFIG_ERROR_STATUSES:
                    raise RuntimeError(
                        f"The model endpoint answered {error.code}; check URL and token."
                    ) from None
                _log.warning("The model endpoint answered %s.", error.code)
                if (
                    error.code < HTTPStatus.INTERNAL_SERVER_ERROR
                    and error.code not in _RETRYABLE_STATUSES
                ):
                    break
                retry_after = min(_retry_after(error), self.timeout_seconds)
            except (
                OSError,
                HTTPException,
                ValueError,
                LookupError,
                TypeError,
            ) as error:
                _log.warning("No usable reply from the model endpoint: %r", error)
        return FAILED_CALL

    def _post(self, request: Request) -> urllib.request.Request:
        body = {
            "model": self.model,
            "messages": [{"role": "user", "content": request.prompt}],
            "max_tokens": request.max_tokens,
            "temperature": 0,
        }
        http_request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if token := os.environ.get(self.token_variable):
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {token.strip()}"
            )
        return http_request


def _retry_after(error: HTTPError) -> float:
    """Return the Retry-After delay in seconds, or zero if the header is missing or not a whole number."""
    seconds = error.headers.get("Retry-After", "")
    return float(seconds) if seconds.isdecimal() else 0.0


def _parse_completion(body: bytes) -> Completion:
    payload = json.loads(body)
    choice = payload["choices"][0]
    usage = payload.get("usage") or {}
    return Completion(
        # A truncated response can end in an unpaired surrogate, which cannot be stored as UTF-8.
        response=str.encode(choice["message"]["content"], errors="replace").decode(),
        finish_reason=choice.get("finish_reason") or "stop",
        prompt_tokens=usage.get("prompt_tokens"),
        completion_tokens=usage.get("completion_tokens"),
    )
