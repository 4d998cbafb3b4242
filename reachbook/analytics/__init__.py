"""Analytics over historical queue snapshots and classified calls."""
