"""Run parameters shared by every closing job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

# The five fact modules, in the order a closing load runs them.
MODULES: tuple[str, ...] = ("sales", "payments", "rounding", "deposits", "guides")

# Shops are stores 100-999; stores 1000 and above are back-office registers.
SHOP_FIRST = 100
SHOP_LAST = 999

# Payment mode 40 (employee account) is never counted as takings.
EXCLUDED_PAYMENT_MODES: tuple[int, ...] = (40,)

# Pseudo payment used to report cash rounding in the tenders fact.
ROUNDING_PAYMENT_ID = 0
ROUNDING_PAYMENT_NAME = "REDONDEO"


@dataclass(frozen=True)
class LoadConfig:
    """Parameters of one closing load or preview.

    modules     which fact modules to build (any of MODULES)
    store, pos  optional store and register; None means all
    first_day   first calendar day of `closed` to include; None means no bound
    last_day    last calendar day of `closed` to include; None means no bound
    vat_rate    VAT rate included in prices
    cascade_skip  when True an empty module suppresses the later modules of
                that closing (sales, payments, rounding, deposits, guides)
    profile     'load' for warehouse facts, 'preview' for the report variant
    writers     how many tables are written at once
    """

    modules: tuple[str, ...] = MODULES
    store: int | None = None
    pos: int | None = None
    first_day: dt.date | None = None
    last_day: dt.date | None = None
    vat_rate: Decimal = Decimal("0.19")
    cascade_skip: bool = False
    profile: str = "load"
    writers: int = 4

    def __post_init__(self) -> None:
        unknown = [m for m in self.modules if m not in MODULES]
        if unknown:
            raise ValueError(f"unknown modules {unknown}; expected a subset of {MODULES}")
        if self.profile not in ("load", "preview"):
            raise ValueError(f"profile must be 'load' or 'preview', not {self.profile!r}")
        object.__setattr__(self, "modules", tuple(m for m in MODULES if m in self.modules))
        object.__setattr__(self, "vat_rate", Decimal(str(self.vat_rate)))

    @classmethod
    def today(cls, **kwargs) -> "LoadConfig":
        """The default batch of a scheduled run: today's closings only."""
        today = dt.date.today()
        return cls(first_day=today, last_day=today, **kwargs)
