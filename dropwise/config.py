"""Business constants of the delivery optimisation, gathered in one frozen object.

Every operator takes a ``Settings`` (defaulting to ``DEFAULTS``) instead of
hard-coding numbers, so a data team can tune a run without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Seeded fixed-size sample of shipment lines (the legacy analysis size).
    sample_size: int = 120_000
    sample_seed: int = 42
    # Driver ratings are a reproducible pseudo-random 4..10 derived from this seed.
    rating_seed: int = 40
    rating_min: int = 4
    rating_span: int = 7
    # Vehicle capacity is divided by this before loading drivers.
    capacity_divisor: int = 3
    # Opportunity cost of a late order, as a share of its product value.
    opportunity_rate: str = "0.05"
    # Number of zip codes kept for the priority set and SKUs in the top report.
    top_zips: int = 100
    top_skus: int = 100
    # Volume buckets (inclusive bounds) used as the rate card's weight classes.
    weight_buckets: tuple = (
        ("A", "0", "15"),
        ("B", "15.001", "30"),
        ("C", "30.001", "45"),
        ("D", "45.001", "100"),
    )
    # Labels the rate card shows for each weight bucket.
    weight_ranges: tuple = (("A", "0-15"), ("B", "15-30"), ("C", "30-45"), ("D", "45+"))
    # Hub-to-zip distance bands in km (inclusive bounds).
    distance_bands: tuple = (
        ("0-5", "0", "5"),
        ("5-10", "5.001", "10"),
        ("10+", "10.001", "25"),
    )
    # Fixed service ratings of the rated delivery vendors; any other vendor is unrated.
    vendor_ratings: tuple = (
        ("VEN-1000", "7.8"),
        ("VEN-2000", "8.1"),
        ("VEN-3000", "8.3"),
        ("VEN-4000", "7.2"),
        ("VEN-5000", "7.6"),
    )
    extra: dict = field(default_factory=dict)

    @property
    def rated_vendors(self) -> list[str]:
        return [v for v, _ in self.vendor_ratings]


DEFAULTS = Settings()
