"""NumPy helpers that Spark tasks apply to one image at a time.

Images are arrays of shape (channel, y, x): uint8 immediately after decoding, float32 otherwise.
"""
