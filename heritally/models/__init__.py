"""Prediction and segmentation models trained on the catalog and uploads."""
