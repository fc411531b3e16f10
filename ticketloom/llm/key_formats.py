"""Structural validation that distinguishes private keys and tokens from other high-entropy data."""

import base64
import json
import re

# ASN.1 tags, and the object identifier (OID) prefix of the PKCS algorithms.
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
CONSTRUCTED = 0x20
PKCS_OID_PREFIX = bytes.fromhex("2a864886f70d01")
MAX_NESTING = 16
OPENSSH_MAGIC = b"openssh-key-v1\0"
# Signature sizes in bytes for the algorithms of RFC 7518 and RFC 8037. RSA signature sizes depend on the key size.
SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
} | {
    f"{scheme}{bits}": (128, 256, 384, 512, 1024)
    for scheme in ("RS", "PS")
    for bits in (256, 384, 512)
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, returning empty bytes for invalid input.

    Padding is optional, and line breaks, including escaped ones, are ignored.
    """
    encoded = re.sub(r"\s|\\[rn]", "", text).rstrip("=")
    try:
        return base64.b64decode(
            encoded + "=" * (-len(encoded) % 4), b"-_", validate=True
        )
    except ValueError:
        return b""


def is_private_key(data: bytes) -> bool:
    """Check whether ``data`` is a complete PKCS #1, #8 or #12, DSA, SEC 1 or OpenSSH private key. Rejects public keys."""
    if data.startswith(OPENSSH_MAGIC):
        return _is_openssh_body(data[len(OPENSSH_MAGIC) :])
    outer = parse_der(data)
    if (
        not outer
        or [tag for tag, _ in outer] != [SEQUENCE]
        or len(fields := outer[0][1]) < 2
    ):
        return False
    tags, values = zip(*fields)
    if tags == (INTEGER,) * 9:
        _, modulus, _, _, first_prime, second_prime = map(int.from_bytes, values[:6])
        return modulus == first_prime * second_prime > 1
    if tags == (INTEGER,) * 6:
        return values[0] == b"\0" and len(values[1]) >= 64
    if tags[:2] == (INTEGER, OCTETS):
        return values[0] == b"\1" and len(values[1]) >= 20
    if tags[:3] == (INTEGER, SEQUENCE, OCTETS):
        return values[0] in (b"\0", b"\1") and bool(
            _algorithm_oid(values[1]) and parse_der(values[2])
        )
    if tags[:2] == (INTEGER, SEQUENCE):
        return values[0] == b"\3" and _algorithm_oid(values[1]).startswith(
            PKCS_OID_PREFIX + b"\x07"
        )
    return tags == (SEQUENCE, OCTETS) and _algorithm_oid(values[0]).startswith(
        (PKCS_OID_PREFIX + b"\x05", PKCS_OID_PREFIX + b"\x0c")
    )


def parse_der(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]] | None:
    """Parse DER into ``(tag, content)`` pairs. Returns None if the lengths are inconsistent at any nesting level."""
    items, offset = [], 0
    while offset < len(data):
        if offset + 2 > len(data) or data[offset + 1] == 0x80 or depth > MAX_NESTING:
            return None
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length > 0x80:
            length, offset = (
                int.from_bytes(data[offset : offset + length - 0x80]),
                offset + length - 0x80,
            )
        content = data[offset : offset + length]
        offset = offset + length
        if offset > len(data) or (
            tag & CONSTRUCTED and (content := parse_der(content, depth + 1)) is None
        ):
            return None
        items.append((tag, content))
    return items


def is_jwt(text: str) -> bool:
    """Check whether ``text`` is a signed JWT with the right signature size for its algorithm, or an encrypted JWT."""
    parts = [decode_base64(part) for part in text.split(".")]
    try:
        header = json.loads(parts[0])
    except (ValueError, RecursionError):
        return False
    if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
        return False
    if len(parts) == 5:
        return (
            "enc" in header
            and len(parts[2]) in (12, 16)
            and len(parts[4]) in (16, 24, 32)
        )
    return len(parts) == 3 and len(parts[2]) in SIGNATURE_BYTES.get(header["alg"], ())


def _algorithm_oid(items: list) -> bytes:
    return items[0][1] if items and items[0][0] == OBJECT_ID else b""


def _is_openssh_body(data: bytes) -> bool:
    """Check the OpenSSH layout: three encryption fields, a key count of 1, then the public and private sections.

    Every field except the count is a length-prefixed string.
    """

    def skip_string(offset: int) -> int:
        return offset + 4 + int.from_bytes(data[offset : offset + 4])

    count_offset = skip_string(skip_string(skip_string(0)))
    end = skip_string(skip_string(count_offset + 4))
    # An authenticated cipher appends a 16-byte tag after the last string.
    return int.from_bytes(data[count_offset : count_offset + 4]) == 1 and len(
        data
    ) - end in (0, 16)
