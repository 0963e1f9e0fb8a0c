"""Model inputs, distributed training, scoring and attribution."""
