"""Column protection with AES, keys passed in by the caller (never stored in code).

``GCM`` (the default) uses a random nonce, so equal values encrypt differently.
``ECB`` with PKCS padding reproduces the output of existing producers that
exchange Base64 ciphertext; it reveals equal values and is for compatibility.
"""

from __future__ import annotations

import base64

from pyspark.sql import Column
from pyspark.sql import functions as F


def _key(key_b64: str) -> Column:
    raw = base64.b64decode(key_b64)
    if len(raw) not in (16, 24, 32):
        raise ValueError("AES key must be 16, 24 or 32 bytes")
    return F.unbase64(F.lit(key_b64))


def _one_line_base64(binary: Column) -> Column:
    return F.regexp_replace(F.base64(binary), "[\r\n]", "")


def encrypt_text(text: Column | str, key_b64: str, mode: str = "GCM") -> Column:
    """Base64 ciphertext of the UTF-8 bytes of ``text``; null stays null."""
    text = F.col(text) if isinstance(text, str) else text
    padding = "PKCS" if mode == "ECB" else "DEFAULT"
    return _one_line_base64(F.aes_encrypt(F.encode(text, "UTF-8"), _key(key_b64), F.lit(mode), F.lit(padding)))


def decrypt_text(cipher_b64: Column | str, key_b64: str, mode: str = "GCM") -> Column:
    """Plain text back from ``encrypt_text`` output."""
    cipher_b64 = F.col(cipher_b64) if isinstance(cipher_b64, str) else cipher_b64
    padding = "PKCS" if mode == "ECB" else "DEFAULT"
    return F.aes_decrypt(F.unbase64(cipher_b64), _key(key_b64), F.lit(mode), F.lit(padding)).cast("string")
