uf, v1022, a003, a005, a002, b0011, b0012, b0014, b00111, b0019,
b002, b0043, b0046, b005, b006, d0051, d0061, d0031
