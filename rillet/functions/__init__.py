"""Column-level functions: text cleaning, time parsing, IPv4 maths, JSON binding, ciphers, SQL UDFs."""
