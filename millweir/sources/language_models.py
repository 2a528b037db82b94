"""Language model clients and request settings.

A client is any picklable, thread-safe callable that takes a :class:`ModelRequest` and returns the response text.
It raises :class:`ModelRefusal` for non-retryable refusals and :class:`TemporaryFailure` for retryable errors.
"""

from __future__ import annotations

import http.client
import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus

# Default system instruction and safety thresholds for requests.
SYSTEM_INSTRUCTION = """\
You are a friendly and helpful assistant.
Ensure your answers are complete, unless the user requests a more concise approach.
When generating code, offer explanations for code segments as necessary and maintain good coding practices.
When presented with inquiries seeking information, provide answers that reflect a deep understanding of the field, guaranteeing their correctness.
For any non-english queries, respond in the same language as the prompt unless otherwise specified by the user.
For prompts involving reasoning, provide a clear explanation of each step in the reasoning process before presenting the final answer.
"""
SAFETY_THRESHOLDS = {
    "HARM_CATEGORY_HATE_SPEECH": "BLOCK_ONLY_HIGH",
    "HARM_CATEGORY_DANGEROUS_CONTENT": "BLOCK_ONLY_HIGH",
    "HARM_CATEGORY_SEXUALLY_EXPLICIT": "BLOCK_ONLY_HIGH",
    "HARM_CATEGORY_HARASSMENT": "BLOCK_ONLY_HIGH",
}
OFFLINE_MODEL_NAME = "offline-stand-in"


@dataclass(frozen=True)
class ModelSettings:
    """Model name and generation parameters. The defaults make responses as deterministic as the model allows."""

    model_name: str = OFFLINE_MODEL_NAME
    system_instruction: str = SYSTEM_INSTRUCTION
    max_output_tokens: int = 1200
    temperature: float = 0.0
    top_p: float = 0.0
    safety_thresholds: Mapping[str, str] = field(default_factory=SAFETY_THRESHOLDS.copy)


@dataclass(frozen=True)
class ModelRequest:
    """A single model request: the prompt, the settings and the row's 1-based attempt number."""

    prompt: str
    settings: ModelSettings
    attempt: int = 1


ModelClient = Callable[[ModelRequest], str]


class ModelRefusal(Exception):
    """A non-retryable error raised when the model rejects the prompt."""


class TemporaryFailure(Exception):
    """A retryable error. ``retry_after_s`` is the retry delay requested by the service."""

    def __init__(self, message: str, retry_after_s: float | None = None):
        super().__init__(message)
        self.retry_after_s = retry_after_s


@dataclass(frozen=True)
class HostedModel:
    """Client for a chat-completions HTTP endpoint.

    The bearer token is read on the executors from the environment variable named by ``token_variable``,
    so it is never serialized into a task or query plan. Endpoints differ in how they accept safety
    thresholds, so ``safety_member`` names the request field to use. Set it to ``None`` to omit them.
    """

    url: str
    token_variable: str = "MILLWEIR_MODEL_TOKEN"
    safety_member: str | None = "safety_settings"
    timeout_s: float = 120.0

    def __call__(self, request: ModelRequest) -> str:
        headers = {"Content-Type": "application/json"}
        if token := os.environ.get(self.token_variable):
            headers["Authorization"] = f"Bearer {token}"
        http_request = urllib.request.Request(
            self.url, json.dumps(self._body(request)).encode(), headers
        )
        try:
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_s
            ) as response:
                choice = json.load(response)["choices"][0]
        except urllib.error.HTTPError as error:
            if (
                error.code in (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
                or error.code >= 500
            ):
                delay = error.headers.get("Retry-After", "")
                raise TemporaryFailure(
                    f"status {error.code}", float(delay) if delay.isdigit() else None
                ) from error
            if error.code == HTTPStatus.REQUEST_ENTITY_TOO_LARGE:
                raise ModelRefusal("the prompt is too long") from error
            raise
        except (OSError, http.client.HTTPException) as error:
            raise TemporaryFailure(str(error)) from error
        if choice.get("finish_reason") == "content_filter":
            raise ModelRefusal("blocked by a safety threshold")
        return choice["message"]["content"]

    def _body(self, request: ModelRequest) -> dict:
        settings = request.settings
        body = {
            "model": settings.model_name,
            "messages": [
                {"role": "system", "content": settings.system_instruction},
                {"role": "user", "content": request.prompt},
            ],
            "max_tokens": settings.max_output_tokens,
            "temperature": settings.temperature,
            "top_p": settings.top_p,
        }
        if self.safety_member:
            thresholds = settings.safety_thresholds.items()
            body[self.safety_member] = [
                {"category": category, "threshold": level}
                for category, level in thresholds
            ]
        return body


@dataclass(frozen=True)
class OfflineModel:
    """Stub client for dry runs that echoes the first two sentences of the prompt.

    To exercise a job's error handling, it rejects long prompts and fails the first attempt for any
    prompt whose length is a multiple of ten.
    """

    max_prompt_length: int = 8_000

    def __call__(self, request: ModelRequest) -> str:
        prompt = request.prompt
        if len(prompt) > self.max_prompt_length:
            raise ModelRefusal("the prompt is too long")
        if request.attempt == 1 and len(prompt) % 10 == 0:
            raise TemporaryFailure("busy", retry_after_s=0)
        sentences = prompt.split(".", 2)
        return prompt if len(sentences) < 3 else f"{sentences[0]}.{sentences[1]}."
