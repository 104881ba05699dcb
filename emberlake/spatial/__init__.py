"""Jobs that match events and fires at a finer grain than region and day."""
