(2000, 2010, 2020, 2030, 2040, 2050, 2060, 2070, 2080, 2090, 2100)
