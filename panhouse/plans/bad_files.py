"""Error handling for files that the lake jobs cannot process."""

import logging

log = logging.getLogger(__name__)


class BadFilesError(ValueError):
    """Raised in strict mode for invalid files that would otherwise be skipped."""


def report_bad_files(
    count: int, reason: str, example: str | None, strict: bool
) -> None:
    """Log an error for bad files so they do not block the load, or raise it if `strict` is set."""
    if count:
        message = f"{count} files {reason}, among them {example}"
        if strict:
            raise BadFilesError(message)
        log.error(message)
