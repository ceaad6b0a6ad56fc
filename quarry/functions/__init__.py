"""Column-expression helpers."""

from quarry.functions.hashing import md5_hex_int, minhash_coefficients, linear_hash, bucket_of_pair, MINHASH_PRIME

__all__ = [
    "md5_hex_int", "minhash_coefficients", "linear_hash", "bucket_of_pair", "MINHASH_PRIME",
    
    
]
