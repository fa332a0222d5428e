"""Schema registry client."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from time import sleep
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class SchemaUnavailableError(RuntimeError):
    """Raised when a subject is still unavailable after all retries."""


@dataclass(frozen=True)
class SchemaVersion:
    version: int
    schema_id: int
    schema: str


@dataclass(frozen=True)
class Subject:
    """The schema versions for a topic's keys or values, oldest first."""

    name: str
    versions: tuple[SchemaVersion, ...]

    @property
    def newest(self) -> SchemaVersion:
        return self.versions[-1]

    def version(self, number: int) -> SchemaVersion:
        return {
            schema_version.version: schema_version for schema_version in self.versions
        }[number]

    def by_id(self) -> dict[int, SchemaVersion]:
        """Map each schema ID to its latest version. A re-registered schema keeps its ID."""
        return {
            schema_version.schema_id: schema_version for schema_version in self.versions
        }


def value_subject(topic: str) -> str:
    return f"{topic}-value"


def key_subject(topic: str) -> str:
    return f"{topic}-key"


@dataclass(frozen=True)
class Registry:
    """Looks up subjects through ``fetch``, which returns the registry's JSON response for each version of a subject.

    A connector registers a subject with its first message, which may arrive after ingestion has started. Missing
    subjects are therefore retried, as are connection errors and malformed responses during registry startup.
    """

    fetch: Callable[[str], list[str]]
    tries: int = 10
    pause_seconds: float = 5.0

    @classmethod
    def at_url(cls, url: str, timeout_seconds: float = 30.0) -> "Registry":
        """Create a client for the registry's REST API."""

        def http_get(path: str) -> str:
            with urlopen(
                f"{url.rstrip('/')}/subjects/{path}", timeout=timeout_seconds
            ) as response:
                return response.read().decode()

        def fetch_versions(subject: str) -> list[str]:
            versions_path = f"{quote(subject, safe='')}/versions"
            return [
                http_get(f"{versions_path}/{version}")
                for version in json.loads(http_get(versions_path))
            ]

        return cls(fetch_versions)

    @classmethod
    def from_replies(cls, replies: DataFrame) -> "Registry":
        """Create a client backed by saved responses: one row per version, with ``subject`` and ``reply`` columns."""
        responses_by_subject = group_responses_by_subject(replies)
        return cls(lambda subject: responses_by_subject.get(subject, []))

    def subject(self, name: str) -> Subject:
        last_error = None
        for attempt in range(1, self.tries + 1):
            if attempt > 1:
                sleep(self.pause_seconds)
            try:
                if responses := self.fetch(name):
                    return parse_subject(name, responses)
            except Exception as error:
                last_error = error
            log.warning(
                "subject %s is not available (try %d of %d)", name, attempt, self.tries
            )
        raise SchemaUnavailableError(
            f"no schema for {name} after {self.tries} tries"
        ) from last_error


def group_responses_by_subject(replies: DataFrame) -> dict[str, list[str]]:
    """Group saved responses by subject. Collecting is safe because there is only one row per schema version."""
    responses_by_subject: dict[str, list[str]] = {}
    for subject, response in replies.select("subject", "reply").collect():
        responses_by_subject.setdefault(subject, []).append(response)
    return responses_by_subject


def parse_subject(name: str, replies: list[str]) -> Subject:
    entries = sorted(map(json.loads, replies), key=lambda entry: entry["version"])
    return Subject(
        name,
        tuple(
            SchemaVersion(entry["version"], entry["id"], entry["schema"])
            for entry in entries
        ),
    )
