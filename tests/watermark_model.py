"""What the watermarked stream counts, restated event by event: a plain model that the stream is tested against."""

from __future__ import annotations

KEY = ["window_start", "window_end", "action_type"]
