"""Parse a MIME message into its parts with the standard library. Parts are filtered downstream in Spark."""

import email
import email.policy
from collections.abc import Iterator
from email.message import Message
from email.utils import collapse_rfc2231_value

_ATTACHED_MESSAGE_TYPE = "message/rfc822"


class _MimePart(Message):
    """A MIME part whose payload is treated as opaque unless it is a multipart or an attached message."""

    def declared_type(self) -> str:
        return super().get_content_type()

    def get_content_type(self) -> str:
        content_type = self.declared_type()
        is_opaque_message = (
            content_type.startswith("message/")
            and content_type != _ATTACHED_MESSAGE_TYPE
        )
        return "application/octet-stream" if is_opaque_message else content_type


class _RawHeaderPolicy(email.policy.Compat32):
    """Returns headers unfolded and decoded as UTF-8, which is much cheaper than full header parsing."""

    def header_fetch_parse(self, name: str, value: str) -> str:
        unfolded = value.replace("\r", "").replace("\n", "")
        return unfolded.encode("utf-8", "surrogateescape").decode("utf-8", "replace")


def parse_message(
    content: bytes | None, payload_type: str | None = None
) -> dict | None:
    """Return the subject and the parts in depth-first order, or None if ``content`` is None or cannot be parsed.

    Payload bytes are included only for parts whose content type is ``payload_type``.
    """
    if content is None:
        return None
    try:
        message = email.message_from_bytes(
            content, _MimePart, policy=_RawHeaderPolicy()
        )
        return {
            "subject": _decode_header_text(message["subject"]),
            "parts": list(_iter_parts(message, payload_type)),
        }
    except (RecursionError, LookupError, TypeError, ValueError):
        return None


def _iter_parts(message: _MimePart, payload_type: str | None) -> Iterator[dict]:
    for part_no, part in enumerate(message.walk()):
        content_type = part.declared_type()
        is_container = (
            content_type.startswith("multipart/")
            or content_type == _ATTACHED_MESSAGE_TYPE
        )
        payload = None if is_container else part.get_payload(decode=True)
        yield {
            "part_no": part_no,
            "content_type": content_type,
            "file_name": _decode_header_text(_get_file_name(part)),
            "size_bytes": None if payload is None else len(payload),
            "file_bytes": payload if content_type == payload_type else None,
        }


def _get_file_name(part: _MimePart) -> str | None:
    """Return the file name as sent. ``Message.get_filename`` would strip whitespace and angle brackets from it."""
    name = part.get_param("filename", part.get_param("name"), "content-disposition")
    return collapse_rfc2231_value(name) if isinstance(name, tuple) else name


def _decode_header_text(header: str | None) -> str | None:
    """Return the header text with RFC 2047 encoded words decoded."""
    if header is None:
        return None
    text = (
        str(email.policy.default.header_factory("subject", header))
        if "=?" in header
        else header
    )
    return text.encode("utf-8", "replace").decode("utf-8")
