SELECT * FROM ledger WHERE code IN ('70', '60', '71', '9901', '9904', '54', '55', '17', '43', '100')
