"""Detect private keys and signed tokens by validating the structure of their decoded bytes.

Every encoded length must fit exactly inside its parent, which is extremely rare in random bytes.
Public keys and certificates are also well formed, but have other structures and are not reported.
"""

import base64
import json
import re

# ASN.1 tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING_DEPTH = 16

# OID prefixes of the PKCS #5 and PKCS #12 password-based ciphers.
_PASSWORD_CIPHERS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes, in bytes, for each JSON Web Signature algorithm.
_RSA_SIZES = range(128, 1025, 64)
_SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{family}{bits}": _RSA_SIZES
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def from_base64(written: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes if it is invalid."""
    unpadded = written.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except ValueError:
        return b""


def _parse_der_items(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Parse DER into (tag, content) pairs. Raise ValueError unless they fill `data` exactly."""
    items, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            length_size = length & 0x7F
            length = int.from_bytes(data[offset : offset + length_size])
            offset = offset + length_size
            if length < 0x80:
                raise ValueError("a length is not in its shortest form")
        if offset + length > len(data) or depth > _MAX_NESTING_DEPTH:
            raise ValueError("a length runs past its parent")
        content = data[offset : offset + length]
        offset = offset + length
        items.append(
            (
                tag,
                _parse_der_items(content, depth + 1) if tag & _CONSTRUCTED else content,
            )
        )
    return items


def _detect_der_key_kind(data: bytes) -> str | None:
    if not data.startswith(bytes([_SEQUENCE])):
        return None
    try:
        ((_, fields),) = _parse_der_items(data)
    except ValueError:
        return None
    tags = [tag for tag, _ in fields]
    contents = [content for _, content in fields]

    def get_algorithm_oid(identifier: list) -> bytes:
        return (
            identifier[0][1] if identifier and identifier[0][0] == _OBJECT_ID else b""
        )

    if tags == [_SEQUENCE, _OCTETS] and get_algorithm_oid(contents[0]).startswith(
        _PASSWORD_CIPHERS
    ):
        return "pkcs"
    if tags[:1] != [_INTEGER] or contents[0] not in (b"\0", b"\1"):
        return None
    if tags[:9] == [_INTEGER] * 9:
        return "rsa"
    if tags == [_INTEGER] * 6:
        return "dsa"
    if tags[1:2] == [_OCTETS] and contents[0] == b"\1" and 20 <= len(contents[1]) <= 66:
        return "ec"
    if tags[1:3] == [_SEQUENCE, _OCTETS] and get_algorithm_oid(contents[1]):
        return "pkcs"
    return None


def _is_openssh_key(data: bytes) -> bool:
    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    if not data.startswith(_OPENSSH_MAGIC):
        return False
    # Layout: cipher name, KDF name, KDF options, key count, public key, private key.
    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    auth_tag_length = len(data) - skip_strings(offset + 4, 2)
    return data[offset : offset + 4] == b"\0\0\0\1" and auth_tag_length in (0, 16)


def _is_openpgp_key(data: bytes) -> bool:
    """Return whether packets fill `data` exactly, start with a secret key and include a user ID."""
    packets, offset = [], 0
    while offset + 2 < len(data) and data[offset] & 0x80:
        tag_byte, length_byte = data[offset : offset + 2]
        if not tag_byte & 0x40:
            tag, length_size = tag_byte >> 2 & 0x0F, 1 << (tag_byte & 3)
            length = int.from_bytes(data[offset + 1 : offset + 1 + length_size])
        elif length_byte < 192:
            tag, length_size, length = tag_byte & 0x3F, 1, length_byte
        elif length_byte < 224:
            tag, length_size, length = (
                tag_byte & 0x3F,
                2,
                (length_byte - 192 << 8) + data[offset + 2] + 192,
            )
        else:
            tag, length_size, length = (
                tag_byte & 0x3F,
                5,
                int.from_bytes(data[offset + 2 : offset + 6]),
            )
        packets.append((tag, data[offset + 1 + length_size : offset + 2 + length_size]))
        offset += 1 + length_size + length
    starts_with_secret_key = packets[:1] in ([(5, b"\4")], [(5, b"\5")], [(5, b"\6")])
    return (
        offset == len(data)
        and starts_with_secret_key
        and any(tag == 13 for tag, _ in packets)
    )


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the key type: rsa, dsa, ec, pkcs (PKCS #8), openssh or openpgp; otherwise None."""
    if _is_openssh_key(data):
        return "openssh"
    return "openpgp" if _is_openpgp_key(data) else _detect_der_key_kind(data)


def is_signed_jwt(written: str) -> bool:
    """Return whether a three-part token's signature length matches its JSON header's algorithm."""
    header, payload, signature = map(from_base64, written.split("."))
    try:
        return (
            bool(payload)
            and len(signature) in _SIGNATURE_SIZES[json.loads(header)["alg"]]
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def is_basic_auth(data: bytes) -> bool:
    """Return whether the bytes are HTTP Basic authentication credentials (`username:password`)."""
    return bool(re.fullmatch(rb"[\w.@+-]+:[!-~]{4,}", data))
