"""Jobs that report where and when fraud happens."""
