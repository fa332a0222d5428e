"""Tests for schema registry lookups."""

import io
import json

import pytest

from tidewake.sources import registry
from tidewake.sources.registry import Registry, SchemaUnavailableError, parse_subject


def make_registry_response(version: int, schema_id: int) -> str:
    return json.dumps(
        {
            "subject": "orders-value",
            "version": version,
            "id": schema_id,
            "schema": '"long"',
        }
    )


@pytest.fixture
def pauses(monkeypatch) -> list[float]:
    sleep_durations = []
    monkeypatch.setattr(registry, "sleep", sleep_durations.append)
    return sleep_durations


def test_missing_subject_raises_after_ten_attempts_five_seconds_apart(pauses):
    requested_subjects = []
    with pytest.raises(SchemaUnavailableError):
        Registry(requested_subjects.append).subject("orders-value")
    assert (requested_subjects, pauses) == (["orders-value"] * 10, [5.0] * 9)


@pytest.mark.parametrize("failure", [ConnectionRefusedError, EOFError, RuntimeError])
def test_retries_until_registry_is_available(pauses, failure):
    def fetch(_: str) -> list[str]:
        if len(pauses) < 3:
            raise failure
        return [make_registry_response(1, 7)]

    assert Registry(fetch).subject("orders-value").newest.schema_id == 7


def test_retries_on_malformed_responses_during_registry_startup(pauses):
    # The first four responses are synthetic and deliberately malformed.
    responses = iter(
        [
            make_registry_response(1, 7)[:20],
            "<html>starting</html>",
            '{"error_code": 50001}',
            "null",
            make_registry_response(1, 7),
        ]
    )
    assert (
        Registry(lambda _: [next(responses)]).subject("orders-value").newest.schema_id
        == 7
    )
    assert len(pauses) == 4


def test_reregistered_schema_resolves_to_highest_version():
    subject = parse_subject(
        "orders-value",
        [
            make_registry_response(10, 7),
            make_registry_response(1, 7),
            make_registry_response(2, 8),
        ],
    )
    assert subject.newest.version == 10
    assert {
        schema_id: schema.version for schema_id, schema in subject.by_id().items()
    } == {7: 10, 8: 2}


def test_all_versions_are_fetched_over_http(monkeypatch):
    versions_url = "http://registry.invalid/subjects/shop%2Forders-value/versions"
    responses = {
        versions_url: "[1, 3]",
        f"{versions_url}/1": make_registry_response(1, 7),
        f"{versions_url}/3": make_registry_response(3, 9),
    }
    monkeypatch.setattr(
        registry, "urlopen", lambda url, timeout: io.BytesIO(responses[url].encode())
    )
    assert list(
        Registry.at_url("http://registry.invalid/").subject("shop/orders-value").by_id()
    ) == [7, 9]
