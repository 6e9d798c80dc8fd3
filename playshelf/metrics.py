"""Definitions of the ten popularity metrics, with their sources and output columns."""

from typing import NamedTuple

# Popularity source ids for the catalogue site and the game store.
SITE = 121
STORE = 1


class Metric(NamedTuple):
    source: int
    popularity_type: int
    column: str
    measures: str

    @property
    def condition(self) -> str:
        """SQL predicate for the popularity records of this metric."""
        return (
            f"external_popularity_source = {self.source} "
            f"AND popularity_type = {self.popularity_type}"
        )


VISITS = Metric(SITE, 1, "site_visits_score", "visits to the game's page")
PLAYING = Metric(SITE, 2, "site_playing_score", "users who are playing the game")
WANT_TO_PLAY = Metric(
    SITE, 3, "site_want_to_play_score", "users who want to play the game"
)
PLAYED = Metric(SITE, 4, "site_played_score", "users who have played the game")
PEAK_PLAYERS = Metric(
    STORE, 5, "store_24h_peak_players_score", "peak players within 24 hours"
)
POSITIVE_REVIEWS = Metric(
    STORE, 6, "store_positive_reviews_score", "positive store reviews"
)
NEGATIVE_REVIEWS = Metric(
    STORE, 7, "store_negative_reviews_score", "negative store reviews"
)
TOTAL_REVIEWS = Metric(STORE, 8, "store_total_reviews_score", "all store reviews")
TOP_SELLERS = Metric(
    STORE, 9, "store_global_top_sellers_score", "worldwide store sales"
)
WISHLISTS = Metric(
    STORE, 10, "store_most_wishlisted_upcoming_score", "wishlists before release"
)

# Listed in the models' column order.
SITE_METRICS = (VISITS, PLAYING, WANT_TO_PLAY, PLAYED)
STORE_METRICS = (
    WISHLISTS,
    TOP_SELLERS,
    TOTAL_REVIEWS,
    NEGATIVE_REVIEWS,
    POSITIVE_REVIEWS,
    PEAK_PLAYERS,
)
ALL_METRICS = STORE_METRICS + SITE_METRICS
