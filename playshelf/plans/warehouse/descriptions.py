"""Model columns in schema order, with the descriptions stored as column comments."""

from collections.abc import Sequence

from playshelf.metrics import ALL_METRICS, SITE_METRICS, STORE_METRICS, Metric


def _describe_scores(metrics: Sequence[Metric]) -> dict[str, str]:
    return {
        metric.column: f"Relative popularity by {metric.measures}."
        for metric in metrics
    }


SITE_COLUMNS = {"game_id": "The scored game.", **_describe_scores(SITE_METRICS)}

STORE_COLUMNS = {"game_id": "The scored game.", **_describe_scores(STORE_METRICS)}

DASHBOARD_COLUMNS = {
    "id": "The game. It repeats only if a load holds differing versions of it.",
    "name": "Title.",
    "first_release_date": "UTC day of the earliest release, past or planned.",
    "created_at": "When the catalogue entry was made, in epoch seconds.",
    "load_timestamp": "UTC start of the load that brought the row.",
    "cover_url": "Large cover picture, or a placeholder.",
    "parent_game_id": "The game that this one extends or belongs to.",
    "site_url": "The game's page on the catalogue site.",
    "game_type_id": "Code for main game, add-on, bundle and so on.",
    "game_type_name": "Label of the type code; null if the code is unknown.",
    "game_status_id": "Code for the stage of release; 0 is released.",
    "game_status_name": "Label of the status code; null if the code is unknown.",
    "genre_names": "Genres, sorted and separated by commas.",
    "platform_names": "Platforms, sorted and separated by commas.",
    "hypes": "Users who followed the game ahead of its release.",
    "rating": "Mean user rating, from 0 to 100.",
    "rating_count": "Users who rated the game.",
    "total_rating": "Mean rating of users and critics together.",
    "total_rating_count": "Users and critics who rated the game.",
    "aggregated_rating": "Mean critic rating.",
    "aggregated_rating_count": "Critics who rated the game.",
    **_describe_scores(ALL_METRICS),
}
