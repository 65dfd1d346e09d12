"""Common words in identifiers, placeholders and prose."""

CODE_WORDS = """abstract accept access account action active adapter address admin agent aggregate
algorithm alias allow analysis api append application archive args argument array assert async
attribute authentication authorization auto backend backup base batch bearer binary block body
boolean broker bucket buffer builder bytes cache call callback catalog certificate change channel
check child cipher class client close cloud cluster code collect column command commit common
compare component compute config configuration connection console constant consumer container
content context controller converter copy count create credential credentials current cursor custom
data database date debug decimal decode default define delete deploy description deserializer
development device dict digest directory disabled dispatch display document domain double driver
dummy element email empty enabled encode encoding encrypted encryption endpoint engine entity entry
environ environment equal error event example exception exchange execute exists expected expiration
expires export expression extension external extract factory failed false feature fetch field file
filter find first float folder format frame function gateway generate generator global group handler
hash header helper host http https identifier identity image import index info init input insert
instance integer interface internal invalid item iterator java join json key keys kwargs label
lambda last length level library limit line link list listener load local localhost location lock
logger login lookup main manager mapping master match maximum member memory merge message metadata
method metric minimum missing mode model module name namespace network next node none null number
object offset open operation optional options order output owner package page pair parameter params
parent parser partition password path pattern payload permission placeholder plugin point policy
pool port position prefix print private process producer production profile project properties
property protocol provider proxy public python query queue random range reader record redirect
reference refresh region register registry remote remove render replace report repository request
required reset resolve resource response result retry return role root route runtime sample scheduler
schema scope script search secret secure security select selector send sequence serializer server
service session settings setup shared signature signing size socket sort source split stack staging
standard start state static status storage store stream string struct subject suffix support system
table target task template temporary test text thread time timeout timestamp token tokenizer
transaction transform true tuple type unique unknown update upload user username utils validate
validation value values variable vault vector verify version view window worker wrapper writer
""".split()

PROSE_WORDS = (
    """about above africa after again against already also always america among another
answer around asia atlantic australia available because become before begin being below between
board both business call case central certain city come community company could country course
different does during each early east education english enough europe even every family following
found from general german given good government great have health here high history home house
however human important including information instead interest international into just kingdom know
language large later life like little long made make many market might more most much must national
never north nothing office often once only other over pacific paper part people person place please
possible power present president problem program question rather really reason republic research
right said same school science second several should since small social some something south special
still student study such than that their them then there these they thing think this those though
three through today together under united university until used using very want water well were west
what when where whether which while will with within without word work world would year your
""".split()
)

# Placeholder phrases. Keep the words in order so that each phrase can match as a whole.
PLACEHOLDERS = """change me replace me not a real key insert your api key here your access token here
your password here my super secret your secret key""".split()

COMMON_WORDS = (*PROSE_WORDS, *CODE_WORDS, *PLACEHOLDERS)
