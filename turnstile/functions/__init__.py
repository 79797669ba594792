"""Column expressions and the small per-page helpers used inside tasks."""

from turnstile.functions.columns import (
    blank_to_null,
    collapse_ws,
    drop_last_word,
    ensure_trailing_slash,
    fill_template,
    force_https,
    format_season,
    is_season_label,
    join_url,
    label_era,
    name_key,
    normalize_name,
    normalize_site,
    percent_fixed,
    percent_trimmed,
    round_metric,
    row_label,
    season_label,
    season_start,
    truncate_label,
)

__all__ = [
    "blank_to_null", "collapse_ws", "drop_last_word", "ensure_trailing_slash", "fill_template",
    "force_https", "format_season", "is_season_label", "join_url", "label_era", "name_key",
    "normalize_name", "normalize_site", "percent_fixed", "percent_trimmed", "round_metric",
    "row_label", "season_label", "season_start", "truncate_label",
]
