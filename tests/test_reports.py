"""Compare reports with brute-force results, using limits low enough to trigger pruning on small inputs."""

import json
from collections import Counter, defaultdict
from itertools import combinations, groupby
from random import Random

from playshelf.plans.families.related import find_related
from playshelf.plans.reports.platforms import find_frequent_platform_sets
from playshelf.plans.reports.trends import find_streaks
from tests.building import make_game, make_lookup_rows, make_reading, table
from tests.comparing import assert_same_rows

_random = Random(13)
PLATFORMS = {
    id: set(_random.choices(range(6), [9, 5, 3, 2, 1, 1], k=id % 5)) for id in range(90)
}
GAMES = [
    make_game(
        id,
        genres=_random.choice(["[1]", "[1]", "[1,2]"]),
        platforms=json.dumps([99, *platforms]),
        rating_count=_random.choice([None, 0, 1, 2]),
    )
    for id, platforms in PLATFORMS.items()
]
PLATFORM_LOOKUP_ROWS = make_lookup_rows(dict.fromkeys(range(6), "Listed"))


def test_top_k_candidate_pruning_preserves_related_games(spark):
    ranked_games = sorted(
        GAMES, key=lambda g: (g["rating_count"] is None, -(g["rating_count"] or 0))
    )
    expected = []
    for game in GAMES:
        candidates = [
            g for g in ranked_games if g is not game and g["genres"] == game["genres"]
        ]
        platform_overlaps = [
            (g, len(PLATFORMS[g["id"]] & PLATFORMS[game["id"]])) for g in candidates
        ]
        related = [
            (g["id"], g["rating_count"], count)
            for g, count in platform_overlaps
            if count
        ]
        expected += [
            (game["id"], rank, *entry) for rank, entry in enumerate(related[:3], 1)
        ]
    lookup_df = table(spark, "platforms", PLATFORM_LOOKUP_ROWS)
    actual_df = find_related(
        table(spark, "games", GAMES), lookup_df, lookup_df, count=3
    )
    assert_same_rows(actual_df.collect(), expected)


def test_frequent_platform_sets_are_not_pruned(spark):
    baskets = [sorted(platforms) for platforms in PLATFORMS.values() if platforms]
    itemset_counts = Counter(
        items for basket in baskets for n in (2, 3) for items in combinations(basket, n)
    )
    actual_df = find_frequent_platform_sets(
        table(spark, "games", GAMES),
        table(spark, "platforms", PLATFORM_LOOKUP_ROWS),
        24,
    )
    assert_same_rows(
        actual_df.drop("support", "lift").collect(),
        [
            (*(*items, None)[:3], count)
            for items, count in itemset_counts.items()
            if count >= len(baskets) / 24
        ],
    )


def test_repeated_readings_of_one_game_do_not_raise_chart_cutoff(spark):
    loads = [f"{number}.5" for number in range(8)]
    history = [
        make_reading(0, 9.0 + n, load_id=load) for load in loads[1:] for n in range(30)
    ]
    for load in loads:
        values = Random(load).choices([-2.0, 0.0, 1.0, 2.0, 3.0, 4.0], k=20)
        history += [
            make_reading(n % 12, value, load_id=load) for n, value in enumerate(values)
        ]
    ranks_by_game = defaultdict(dict)
    for load in loads:
        sorted_scores = sorted(
            (-r["value"], r["game_id"]) for r in history if r["load_id"] == load
        )
        for rank, id in enumerate(
            list(dict.fromkeys(id for _, id in sorted_scores))[:4], 1
        ):
            ranks_by_game[id][load] = rank
    expected = []
    for id, rank_by_load in ranks_by_game.items():
        for streak in [
            list(group)
            for is_ranked, group in groupby(loads, rank_by_load.__contains__)
            if is_ranked
        ]:
            best_rank = min(rank_by_load[load] for load in streak)
            expected.append(
                (
                    1,
                    id,
                    streak[0],
                    streak[-1],
                    len(streak),
                    best_rank,
                    streak[-1] == loads[-1],
                )
            )
    actual_df = find_streaks(table(spark, "popularity_history", history), chart_size=4)
    assert_same_rows(actual_df.collect(), expected)
