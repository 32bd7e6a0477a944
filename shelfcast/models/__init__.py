"""Daily demand models. Each is fitted across all series without holding per-product state in memory."""
