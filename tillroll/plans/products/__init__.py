"""Product analyses derived from sale lines: catalogue, prices, rankings and availability."""
