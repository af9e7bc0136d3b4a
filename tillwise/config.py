"""Settings shared by every stage of the pricing job.

One frozen object carries all tunables so that preparation, training,
recommendation and backtest always run on one consistent set of values.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace


@dataclass(frozen=True)
class Settings:
    # Cleaning: lowest unit price and quantity kept, both inclusive.
    min_price: float = 0.01
    min_qty: int = 1
    # Countries that keep their own label; the rest become "Other".
    top_countries: int = 5
    # Fewest daily rows (summed over country buckets) a SKU needs.
    min_obs: int = 60
    # Unit cost as a share of the SKU's all-history median price.
    cost_ratio: float = 0.60
    # Candidate prices per series, both ends included.
    grid_steps: int = 25
    price_lower_mult: float = 0.80
    price_upper_mult: float = 1.20
    # Length of the trailing holdout in weeks.
    holdout_weeks: int = 8
    # Demand model: boosted trees of depth 6, learning rate 0.06, L2 0.01 and
    # seed 42. Training rows are dealt over so many partitions, fewer for small tables
    # and more for very large ones, so the trees don't depend on the size of the cluster.
    seed: int = 42
    max_depth: int = 6
    learning_rate: float = 0.06
    l2_penalty: float = 0.01
    max_iter: int = 100
    max_bins: int = 255
    min_rows_per_leaf: int = 20
    training_partitions: int = 16

    @property
    def holdout_days(self) -> int:
        return 7 * self.holdout_weeks

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)

    def as_dict(self) -> dict:
        return asdict(self)


DEFAULT = Settings()

# Floor applied to prices before taking logs.
PRICE_FLOOR = 1e-6
