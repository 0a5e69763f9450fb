"""Registry of streaming jobs and their sources."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from vouchermart.sources import Sources
from vouchermart.streaming import merchants, orders, sessions, vouchers
from vouchermart.streaming.live_table import LandingZone, LiveTable


@dataclass(frozen=True)
class StreamDefinition:
    """A live table's factory function, streaming sources and static lookup sources."""

    define: Callable[..., LiveTable]
    streamed: tuple[str, ...]
    fixed: tuple[str, ...] = ()

    def open(
        self, landing_zone: LandingZone, sources: Sources, target_dir: str
    ) -> LiveTable:
        """Build the live table from the given sources, ready to be started or resumed."""
        streams = [landing_zone[name] for name in self.streamed]
        return self.define(
            *streams, *(sources[name] for name in self.fixed), target_dir
        )


STREAMS = {
    "hourly_orders": StreamDefinition(orders.hourly_orders, ("order_header",)),
    "daily_deal_billing": StreamDefinition(
        orders.daily_deal_billing, ("order_line",), ("order_header",)
    ),
    "order_payment_outcome": StreamDefinition(
        orders.order_payment_outcome, ("order_header", "payment_transaction")
    ),
    "checkout_sessions": StreamDefinition(
        sessions.checkout_sessions, ("order_header",)
    ),
    "daily_ratings": StreamDefinition(
        merchants.daily_ratings, ("ratings_and_reviews",), ("order_header",)
    ),
    "outlet_current_status": StreamDefinition(
        merchants.outlet_current_status, ("outlets_open_with_deals",)
    ),
    "voucher_reuse_alerts": StreamDefinition(
        vouchers.voucher_reuse_alerts, ("voucher_event",)
    ),
}
