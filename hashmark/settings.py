"""Default seasons, positions and league rules. Every job takes them as parameters."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

SKILL_POSITIONS = ("QB", "RB", "WR", "TE")
ROUTE_POSITIONS = ("WR", "TE", "RB")

CURRENT_SEASON = 2025
PROJECTION_SEASON = 2026

# Route estimates start in 2012; rates based on fewer than MIN_ROUTES routes are too noisy to publish.
ROUTE_SEASONS = tuple(range(2012, CURRENT_SEASON + 1))
MIN_ROUTES = 50

# Manual ID overrides for players not yet in the registry, and the synthetic ID prefix for other unmatched players.
ID_OVERRIDES = {"Tavrik Ondrelune": "ONDRELUNE_2026"}
SYNTHETIC_ID_PREFIX = "SL_"

# Points per reception by position, and the default for positions that the league doesn't list.
RECEPTION_POINTS = {"QB": 0.0, "RB": 0.5, "WR": 0.5, "TE": 1.0}
OTHER_RECEPTION_POINTS = 0.5

# Number of players needed at each position in a twelve-team league with two quarterback slots.
DEMAND = {"QB": 24, "RB": 34, "WR": 48, "TE": 14}

# Upper bound of each age bucket, and each position's multiplier per bucket.
AGE_CUTOFFS = (23, 26, 28, 30, 32, 99)
AGE_MULTIPLIERS = {
    "QB": (1.04, 1.03, 1.00, 0.96, 0.90, 0.82),
    "RB": (1.12, 1.05, 0.96, 0.86, 0.74, 0.62),
    "WR": (1.12, 1.07, 1.00, 0.92, 0.84, 0.74),
    "TE": (1.10, 1.06, 1.00, 0.95, 0.90, 0.84),
}

# Minimum price, name and description of each tier. The last tier covers all remaining prices.
TIERS = (
    (50, "TIER 1", "Elite / anchor"),
    (30, "TIER 2", "Strong starter"),
    (18, "TIER 3", "Solid starter"),
    (8, "TIER 4", "Flex / depth"),
    (2, "TIER 5", "Bench upside"),
    (None, "TIER 6", "Min-value / stash"),
)


@dataclass(frozen=True)
class League:
    """Scoring and auction rules for a league.

    The prices of the ``top_n`` players sum to exactly ``budget``. ``qb_premium`` multiplies a quarterback's value
    over replacement, because a second quarterback slot makes them scarce.
    """

    pass_td_pts: float = 4.0
    reception_points: Mapping[str, float] = field(default_factory=RECEPTION_POINTS.copy)
    demand: Mapping[str, int] = field(default_factory=DEMAND.copy)
    qb_premium: float = 1.5
    top_n: int = 300
    budget: int = 3000
    age_cutoffs: Sequence[float] = AGE_CUTOFFS
    age_multipliers: Mapping[str, Sequence[float]] = field(
        default_factory=AGE_MULTIPLIERS.copy
    )

    def __post_init__(self) -> None:
        if not self.demand or min(self.demand.values()) < 1:
            raise ValueError(
                "a league needs a demand of at least 1 for each of its positions"
            )
        if self.top_n < 1:
            raise ValueError("top_n must be at least 1")
        if list(self.age_cutoffs) != sorted(set(self.age_cutoffs)):
            raise ValueError("age_cutoffs must be strictly ascending")
        if any(
            len(curve) != len(self.age_cutoffs)
            for curve in self.age_multipliers.values()
        ):
            raise ValueError("age_multipliers need one value per age cutoff")

    @property
    def positions(self) -> tuple[str, ...]:
        """The positions that the league drafts."""
        return tuple(self.demand)


DEFAULT_LEAGUE = League()
