"""Multiclass gradient-boosted trees (Chen and Guestrin, 2016). MLlib's GBT classifier supports only binary labels."""
