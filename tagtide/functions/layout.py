"""Text formatting for trend reports. Multi-line sections are arrays of strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_prepend,
    collect_list,
    format_string,
    lit,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from tagtide.functions import ColumnOrName, as_column
from tagtide.functions.clock import format_utc

# Report templates.
BANNER = "----------- %s -----------"
TITLE = "*** Top {k} {tokens} ***"
ENTRY = "%s|%s"
LIFETIME_ESTIMATE = "distinct since start: %s"
WINDOW_ESTIMATE = "distinct in window: %s"
MESSAGE_PREVIEW = "message: %s"
COUNT_PREVIEW = "count: %s|%s"


def ranked_list(token: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate top-k rows into a sorted array of (`rank`, `token`, `amount`) structs."""
    entry = struct(
        "rank", as_column(token).alias("token"), as_column(count).alias("amount")
    )
    return sort_array(collect_list(entry))


def format_title(token_type: str, k: int) -> Column:
    """Format the title of a top-k list of words or hashtags."""
    return lit([TITLE.format(k=k, tokens=f"{token_type.capitalize()}s")])


def format_heading(epoch_seconds: ColumnOrName, token_type: str, k: int) -> Column:
    """Format the timestamp banner, followed by the title from `format_title`."""
    return array_prepend(
        format_title(token_type, k), format_string(BANNER, format_utc(epoch_seconds))
    )


def entries(ranked: ColumnOrName) -> Column:
    """Format each entry of a `ranked_list` as one line."""
    return transform(
        ranked, lambda entry: format_string(ENTRY, entry.token, entry.amount)
    )


def format_estimates(
    lifetime_count: ColumnOrName, window_count: ColumnOrName
) -> Column:
    """Format the lifetime and per-window distinct hashtag counts, showing nulls as 0."""
    return array(
        format_string(LIFETIME_ESTIMATE, zeroifnull(lifetime_count)),
        format_string(WINDOW_ESTIMATE, zeroifnull(window_count)),
    )


def format_message_preview(text: ColumnOrName) -> Column:
    """Format a message as one line of a batch preview."""
    return format_string(MESSAGE_PREVIEW, text)


def format_count_preview(token: ColumnOrName, count: ColumnOrName) -> Column:
    """Format a token count as one line of a batch preview."""
    return format_string(COUNT_PREVIEW, token, count)
