"""HTTP client for a hosted language model."""

import json
import os
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from string import Template
from typing import Any, Self

from pyspark.sql import SparkSession

from gapscope.functions.tasks import register_module_by_value

register_module_by_value(__name__)

SETTINGS_PREFIX = "spark.gapscope.model."
MESSAGES, CHAT = "messages", "chat"

SYSTEM_PROMPT = """\
Each message names a patient, a condition and a quality measure, and then gives one clinical note.
Work out from that note alone whether the patient has the condition and lacks care that the measure
calls for. Answer with a single JSON object and nothing around it. Its keys are:

- has_qualifying_diagnosis (boolean): the note states the condition as a fact about this patient.
  A suspicion, an exclusion or a relative's illness does not count.
- qualifying_icd10_codes_found (list of strings): ICD-10 codes for that condition.
- active_medications_mentioned (list of strings): drugs that the patient takes now, with doses.
- medications_explicitly_discontinued (list of strings): drugs that were ended, and why. No drug
  belongs in both lists.
- lab_values_found (list of objects): loinc_code, value (a number), units and date (YYYY-MM-DD).
- has_care_gap (boolean) and gap_reason (one sentence).
- confidence_score (0 to 1): at least 0.9 where the note is explicit, at least 0.6 where you had to
  infer, and lower where a person should look at the case.
- evidence_quote (string): the passage that your verdict rests on, copied character for character.
- abstractor_notes (string): whatever is missing or doubtful. Report it here; do not fill it in.
"""

MAX_TOKENS = 4096

_RETRYABLE_STATUS_CODES = frozenset({408, 409, 429})

Transport = Callable[[str, Mapping[str, str], bytes, float], bytes]


class ModelNotConfiguredError(LookupError):
    """Raised when the model URL or name is missing from the Spark session config."""


class TruncatedResponseError(Exception):
    """Raised when the model's response is truncated at the token limit."""


def post(url: str, headers: Mapping[str, str], body: bytes, timeout: float) -> bytes:
    """Send an HTTP POST request and return the response body."""
    request = urllib.request.Request(url, body, dict(headers), method="POST")
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


def _is_retryable(error: OSError) -> bool:
    """Return whether the error may be transient, so that a retry could succeed."""
    if isinstance(error, urllib.error.HTTPError):
        return error.code in _RETRYABLE_STATUS_CODES or error.code >= 500
    return True


@dataclass(frozen=True)
class HostedModel:
    """Endpoint, request and retry configuration for a hosted model.

    The "messages" ``protocol`` sends the system prompt in a ``system`` field and reads the reply
    from ``content`` blocks; "chat" sends it as the first message and reads from ``choices``.
    Header values may contain ``$NAME`` placeholders, which each executor resolves from its own
    environment to keep API keys out of query plans, Spark config and event logs.
    """

    url: str
    name: str
    protocol: str = MESSAGES
    headers: Mapping[str, str] = field(default_factory=dict)
    max_tokens: int = MAX_TOKENS
    timeout_seconds: float = 120.0
    attempts: int = 4
    first_pause_seconds: float = 1.0
    transport: Transport = post

    def __post_init__(self) -> None:
        if self.protocol not in (MESSAGES, CHAT):
            raise ValueError(
                f"The protocol must be {MESSAGES} or {CHAT}, not {self.protocol!r}"
            )

    @classmethod
    def from_session(cls, spark: SparkSession) -> Self:
        """The model that ``spark.gapscope.model.url`` and ``.name`` must name.

        ``.protocol``, ``.max_tokens`` and ``.header.<name>`` are optional.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if not (settings.get("url") and settings.get("name")):
            raise ModelNotConfiguredError(
                f"Set {SETTINGS_PREFIX}url and {SETTINGS_PREFIX}name first"
            )
        return cls(
            url=settings["url"],
            name=settings["name"],
            max_tokens=int(settings.get("max_tokens", MAX_TOKENS)),
            protocol=settings.get("protocol", MESSAGES),
            headers={
                key.removeprefix("header."): value
                for key, value in settings.items()
                if key.startswith("header.")
            },
        )

    def connect(self) -> Callable[[str], str]:
        """Return a client for ``make_client_extractor`` that maps a request to its raw reply."""
        headers = {"Content-Type": "application/json"} | {
            name: Template(value).substitute(os.environ)
            for name, value in self.headers.items()
        }

        def call_model(request: str) -> str:
            body = json.dumps(self._body(request)).encode()
            return self._answer(json.loads(self._send(headers, body)))

        return call_model

    def _send(self, headers: Mapping[str, str], body: bytes) -> bytes:
        for attempt in range(self.attempts - 1):
            try:
                return self.transport(self.url, headers, body, self.timeout_seconds)
            except OSError as error:
                if not _is_retryable(error):
                    raise
            # Exponential backoff, with jitter so thousands of tasks don't retry at the same time.
            time.sleep(self.first_pause_seconds * 2**attempt * random.uniform(0.5, 1.5))
        return self.transport(self.url, headers, body, self.timeout_seconds)

    def _body(self, request: str) -> dict[str, Any]:
        user_message = {"role": "user", "content": request}
        body = {"model": self.name, "max_tokens": self.max_tokens}
        if self.protocol == MESSAGES:
            return body | {"system": SYSTEM_PROMPT, "messages": [user_message]}
        return body | {
            "messages": [{"role": "system", "content": SYSTEM_PROMPT}, user_message]
        }

    def _answer(self, response: Mapping[str, Any]) -> str:
        if self.protocol == MESSAGES:
            is_truncated = response.get("stop_reason") == "max_tokens"
            reply_text = "".join(block.get("text", "") for block in response["content"])
        else:
            is_truncated = response["choices"][0].get("finish_reason") == "length"
            reply_text = response["choices"][0]["message"]["content"] or ""
        if is_truncated:
            raise TruncatedResponseError(
                f"answer cut at the limit of {self.max_tokens} tokens"
            )
        return reply_text
