"""Statistical and machine learning models for partners, campaigns and commissions."""
