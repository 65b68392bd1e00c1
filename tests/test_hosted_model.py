"""Tests for the hosted model client. The endpoint, responses and token are fake; no network requests are made."""

import json
import pickle
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from gondola.classification.classifiers import FAILED_CALL, Completion, Request
from gondola.classification.hosted import NAME_CONFIG_KEY, URL_CONFIG_KEY, HostedModel
from tests.support import settings

URL = "https://model.invalid/chat"
REQUEST = Request("Classifique", ["a"], 1100)
RESPONSE_BODY = {
    "choices": [{"message": {"content": "[{"}, "finish_reason": "length"}],
    "usage": {"prompt_tokens": 5, "completion_tokens": 1100},
}


def make_http_error(code, headers=None):
    return HTTPError(URL, code, "made up", headers or {}, None)


def call_with_responses(*responses):
    """Call the model with a sequence of stubbed responses and return the completion and the requests sent."""
    requests = []

    def fake_send(request, _):
        response = responses[len(requests)]
        requests.append(request)
        if isinstance(response, Exception):
            raise response
        return json.dumps(response).encode()

    return (
        HostedModel(URL, "small", tries=3, first_pause_seconds=0, send=fake_send)(
            REQUEST
        ),
        requests,
    )


def test_call_sends_prompt_max_tokens_and_auth_token_and_returns_usage(monkeypatch):
    monkeypatch.setenv("GONDOLA_MODEL_TOKEN", "made-up-token")
    completion, (request,) = call_with_responses(RESPONSE_BODY)
    assert completion == Completion("[{", "length", 5, 1100)
    assert request.get_header("Authorization") == "Bearer made-up-token"
    assert json.loads(request.data) == {
        "model": "small",
        "messages": [{"role": "user", "content": "Classifique"}],
        "max_tokens": 1100,
        "temperature": 0,
    }
    assert b"made-up-token" not in pickle.dumps(HostedModel(URL, "small"))


def test_retries_transient_errors():
    completion, requests = call_with_responses(
        make_http_error(429), TimeoutError(), RESPONSE_BODY
    )
    assert (completion.response, len(requests)) == ("[{", 3)


@pytest.mark.parametrize("asked, least", [("30", 30), ("86400", 120), ("soon", 0)])
def test_respects_retry_after_header_up_to_max_delay(monkeypatch, asked, least):
    delays = []
    monkeypatch.setattr(
        "gondola.classification.hosted.time", SimpleNamespace(sleep=delays.append)
    )
    call_with_responses(make_http_error(429, {"Retry-After": asked}), RESPONSE_BODY)
    assert len(delays) == 1 and least <= delays[0] <= 1.5 * least


@pytest.mark.parametrize(
    "reply, tries",
    [
        (make_http_error(503), 3),
        ({"choices": []}, 3),
        ({"choices": [{"message": {"content": 7}}]}, 3),
        (make_http_error(400), 1),
    ],
)
def test_persistent_error_returns_failed_call_without_raising(reply, tries):
    completion, requests = call_with_responses(reply, reply, reply)
    assert (completion, len(requests)) == (FAILED_CALL, tries)


def test_replaces_unpaired_surrogate_in_response():
    completion, _ = call_with_responses(
        {"choices": [{"message": {"content": "a\ud83d"}}]}
    )
    assert completion.response.encode() == b"a?"


def test_authentication_error_fails_the_job():
    with pytest.raises(RuntimeError, match="401"):
        call_with_responses(make_http_error(401))


def test_model_is_created_from_session_config(spark):
    assert HostedModel.from_session(spark) is None
    with settings(spark, {URL_CONFIG_KEY: URL, NAME_CONFIG_KEY: "small"}):
        assert HostedModel.from_session(spark) == HostedModel(URL, "small")
