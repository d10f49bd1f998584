"""Model preparation, spatially blocked splits, fitting, calibration and persistence.

Fitting uses ``pyspark.ml``; only model parameters (coefficients, medians,
scaler moments, isotonic knots held by MLlib models) reach the driver.
"""
