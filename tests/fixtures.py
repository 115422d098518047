"""Small hand-built exports with the awkward rows every report must handle.

All values are made up for the tests.  Lines follow the export layouts: header lines, trailing
empty fields, a 26-digit value, float notation, a missing gas price, a non-integer timestamp,
lines one piece short and one piece long, duplicate contract lines and a too-short contract line.
"""

from __future__ import annotations

TX_HEADER = (
    "hash,nonce,block_hash,block_number,transaction_index,from_address,to_address,value,gas,gas_price,"
    "input,block_timestamp,max_fee_per_gas,max_priority_fee_per_gas,transaction_type"
)

TX_LINES = [
    TX_HEADER,
    "t01,0,h,1,0,0x1,0xa,90000000000000000000000001,100000,2000000000,0x,1441065599,,,",
    "t02,0,h,1,1,0x1,0xa,1,50000,3000000000,0x,1441065599,,,",
    "t03,0,h,1,2,0x1,0xb,0,30000,2500000000,0x,1441065599,,,",
    "t04,0,h,2,0,0x1,0xb,1999999999999999999,30000,3000000000,0x,1441065600,,,",
    "t05,0,h,2,1,0x1,0xe,5,21000,4000000000,0x,1441065600,,,",
    "t06,0,h,3,0,0x1,,0,900000,1000000000,0x,1451606400,,,",
    "t07,0,h,3,1,0x1,0xe,1.5,21000,1000000000,0x,1451606400,,,",
    "t08,0,h,4,0,0x1,0xd,7,40000,,0x,1546214400,,,",
    "t09,0,h,4,1,0x1,0xf,9,21000,1000000000,0x,1546214400,,,",
    "t10,0,h,4,2,0x1,0xc,7,60000,1000000000,0x,abc,,,",
    "t11,0,h,4,3,0x1,0xa,1,21000,1000000000,0x,1546214400,,",
    't12,0,h,4,4,0x1,0xa,1,21000,1000000000,"0x,1",1546214400,,,',
]

CONTRACT_LINES = [
    "address,bytecode,function_sighashes,is_erc20,extra",
    '0xa,0x60,"0x01,0x02",true,x',
    "0xb,0x60,,false,x",
    "0xb,0x60,,false,x",
    "0xc,0x60,,false,x",
    "0xd,0x60,,false,x",
    "0xf,0x60,,false",
    "0x9,0x60,,false,x",
]

BLOCK_HEADER = (
    "number,hash,parent_hash,nonce,sha3_uncles,logs_bloom,transactions_root,state_root,receipts_root,miner,"
    "difficulty,total_difficulty,size,extra_data,gas_limit,gas_used,timestamp,transaction_count,base_fee_per_gas"
)

BLOCK_LINES = [
    BLOCK_HEADER,
    "1,h,p,n,u,l,t,s,r,0x21,1,1,2000000000,0x,1,1,1441065599,3,",
    "2,h,p,n,u,l,t,s,r,0x21,1,2,2000000000,0x,1,1,1441065600,2,",
    "3,h,p,n,u,l,t,s,r,0x23,1,3,700,0x,1,1,1451606400,2,",
    "4,h,p,n,u,l,t,s,r,0x22,1,4,700,0x,1,1,1546214400,5,",
    "5,h,p,n,u,l,t,s,r,0x24,1,5,big,0x,1,1,1546214401,0,",
    "6,h,p,n,u,l,t,s,r,0x25,1,6,900,0x,1,1,1546214402,0",
]


def lines_frame(spark, lines, src_file="fixture/export_date=2019-01-02/file-000-00000.csv"):
    rows = [(src_file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "src_file string, line_no bigint, line string")
