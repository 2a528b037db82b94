"""Cryptographic keys and service clients for the built-in jobs, read from the Spark session configuration.

Keys are hex strings. Their setting names contain "secret" so that Spark redacts them in its
logs. If a setting is missing, jobs warn and fall back to the public sample keys and offline stubs.
When ``spark.millweir.production`` is true, they raise an error instead.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from millweir.functions.format_preserving import FormatPreservingCipher
from millweir.functions.tokens import TokenKeys
from millweir.operators.calls import DEFAULT_IN_FLIGHT
from millweir.operators.inference import Inference
from millweir.operators.remote import NameService
from millweir.sources.language_models import HostedModel, ModelSettings, OfflineModel
from millweir.sources.name_service import HttpNameService, offline_name_service

logger = logging.getLogger(__name__)

PREFIX = "spark.millweir."

# Publicly known keys for sample data only. They provide no security.
SAMPLE_KEYS = {
    "cipherKey": bytes(range(0, 32)),
    "hmacKey": bytes(range(32, 64)),
    "newCipherKey": bytes(range(64, 96)),
    "newHmacKey": bytes(range(96, 128)),
    "formatKey": bytes.fromhex("000102030405060708090a0b0c0d0e0f"),
    "formatTweak": bytes.fromhex("0123456789abcd"),
}

_warned_settings: set[str] = set()


def _get_setting(
    spark: SparkSession, name: str, fallback_description: str
) -> str | None:
    value = spark.conf.get(PREFIX + name, None)
    if (
        value is None
        and spark.conf.get(PREFIX + "production", "false").lower() == "true"
    ):
        raise LookupError(f"{PREFIX}{name} must be set for real data")
    if value is None and name not in _warned_settings:
        _warned_settings.add(name)
        logger.warning("%s%s is not set; using %s", PREFIX, name, fallback_description)
    return value


def _key(spark: SparkSession, name: str) -> bytes:
    hex_key = _get_setting(spark, f"secret.{name}", "the public sample key")
    return SAMPLE_KEYS[name] if hex_key is None else bytes.fromhex(hex_key)


def get_token_keys(spark: SparkSession) -> TokenKeys:
    """The keys of text tokens: ``secret.cipherKey`` and ``secret.hmacKey``."""
    return TokenKeys(_key(spark, "cipherKey"), _key(spark, "hmacKey"))


def get_new_token_keys(spark: SparkSession) -> TokenKeys:
    """Return the new keys for key rotation from ``secret.newCipherKey`` and ``secret.newHmacKey``."""
    return TokenKeys(_key(spark, "newCipherKey"), _key(spark, "newHmacKey"))


def get_format_cipher(spark: SparkSession, alphabet: str) -> FormatPreservingCipher:
    """Return a format-preserving cipher built from ``secret.formatKey`` and ``secret.formatTweak``."""
    return FormatPreservingCipher(
        _key(spark, "formatKey"), _key(spark, "formatTweak"), alphabet
    )


def get_name_service(spark: SparkSession) -> NameService:
    """Return a client for ``nameService.url``, limited to ``nameService.maxInFlight`` concurrent calls."""
    url = _get_setting(spark, "nameService.url", "the offline stand-in")
    return NameService(
        HttpNameService(url) if url else offline_name_service,
        _get_max_in_flight(spark, "nameService"),
    )


def get_language_model(spark: SparkSession, required: bool = False) -> Inference:
    """Return a client for ``model.name`` at ``model.url``, limited to ``model.maxInFlight`` concurrent calls."""
    if required and spark.conf.get(PREFIX + "model.url", None) is None:
        raise LookupError(f"{PREFIX}model.url must name a model for this job")
    url = _get_setting(spark, "model.url", "the offline stand-in")
    max_in_flight = _get_max_in_flight(spark, "model")
    if url is None:
        return Inference(OfflineModel(), max_in_flight=max_in_flight)
    model_settings = ModelSettings(spark.conf.get(PREFIX + "model.name"))
    return Inference(
        HostedModel(url), settings=model_settings, max_in_flight=max_in_flight
    )


def _get_max_in_flight(spark: SparkSession, service: str) -> int:
    return int(spark.conf.get(f"{PREFIX}{service}.maxInFlight", str(DEFAULT_IN_FLIGHT)))
