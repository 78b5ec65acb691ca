"""Analysis of late-arriving logs and their impact on the streaming counts."""
