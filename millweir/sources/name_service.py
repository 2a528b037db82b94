"""Clients for a remote service that predicts gender from a first name.

A client is any picklable, thread-safe callable that takes a name and returns a :class:`ServiceResponse`.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.parse
import urllib.request
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from typing import NamedTuple


class ServiceResponse(NamedTuple):
    """An HTTP status code and body. For status 200, the body is a JSON object with gender and probability."""

    status: int
    body: str | None


ServiceClient = Callable[[str], ServiceResponse]


@dataclass(frozen=True)
class HttpNameService:
    """HTTP client that calls ``GET <url>?name=<name>``. The name is URL-encoded to prevent injection."""

    url: str
    timeout_s: float = 10.0

    def __call__(self, name: str) -> ServiceResponse:
        separator = "&" if "?" in self.url else "?"
        request_url = self.url + separator + urllib.parse.urlencode({"name": name})
        try:
            with urllib.request.urlopen(
                request_url, timeout=self.timeout_s
            ) as response:
                return ServiceResponse(
                    response.status, response.read().decode(errors="replace")
                )
        except urllib.error.HTTPError as error:
            return ServiceResponse(error.code, None)


def offline_name_service(name: str) -> ServiceResponse:
    """Return a fake, checksum-derived response for dry runs. About 10% of names fail with HTTP 429."""
    checksum = zlib.crc32(name.encode())
    if checksum % 10 == 0:
        return ServiceResponse(HTTPStatus.TOO_MANY_REQUESTS.value, None)
    gender = "female" if checksum % 2 else "male"
    body = {"name": name, "gender": gender, "probability": (50 + checksum % 51) / 100}
    return ServiceResponse(HTTPStatus.OK.value, json.dumps(body))
